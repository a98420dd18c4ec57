"""Token ids against the library on whole texts, and exact round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ODD, documents, prose
from thermohub.llm.byte_bpe import decode, encode, encode_text, encoder, pieces, rank_file, read_ranks


@given(st.text(alphabet=" \n\t a'sé1!", max_size=80))
@settings(max_examples=300, deadline=None)
def test_pieces_give_the_ids_of_the_whole_text(text):
    encoding = encoder(read_ranks_once())
    whole = encoding.encode_ordinary(text)
    assert [i for piece in pieces(text, 3) for i in encoding.encode_ordinary(piece)] == whole


def read_ranks_once(cache={}):
    if not cache:
        cache.update(read_ranks(rank_file()))
    return cache


def test_documents_round_trip(spark):
    texts = ["<|endoftext|> is plain text", "naïve café 東京 🙂\r\n\r\n  x", " ".join(prose(1, 30_000)), " " * 5000]
    rows = ODD + list(enumerate(texts))
    encoding = encoder(read_ranks_once())
    result = decode(encode(documents(spark, rows), rank_file()), rank_file()).collect()
    assert len(result) == len(rows)
    for r in result:
        assert r.token_ids == encode_text(encoding, r.text).tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_an_empty_table_gives_an_empty_result(spark):
    assert decode(encode(documents(spark, []), rank_file()), rank_file()).count() == 0
