"""ARC files that the tests write, converted to WARC and read back."""

import hashlib

from thermohub.llm.web_archives import convert_arc, read_warc

FIELDS = b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n"
VERSION = b"filedesc://x.arc 0.0.0.0 20260301000000 text/plain %d\n%s\n" % (len(FIELDS), FIELDS)


def record(capture_id, payload):
    block = b"HTTP/1.1 200 OK\r\nX-Capture-Id: %d\r\n\r\n" % capture_id + payload
    return b"http://example.org/%d 0.0.0.0 20260301000000 text/html %d\n" % (capture_id, len(block)) + block + b"\n"


def test_payloads_survive_and_repeats_become_revisits(spark, tmp_path):
    big, binary = b"x" * 1000, bytes(range(256)) * 8 + b"\r\n\r\nhttp://not.a/header 0.0.0.0 1 a 5\n"
    payloads = {1: big, 2: big, 3: big, 4: b"small", 5: b"small", 6: b"", 7: binary, 8: "é\n".encode() * 600_000}
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(VERSION + b"".join(record(i, p) for i, p in payloads.items()))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = {r.capture_id: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert rows.keys() == payloads.keys()
    for i, payload in payloads.items():
        assert rows[i].payload_bytes == len(payload) and rows[i].sha1 == hashlib.sha1(payload).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))
        assert i in (1, 2) or bytes(rows[i].payload) == payload
