"""Token counts of flat files that the tests write."""

import numpy as np
import pytest

from thermohub.llm.token_files import count_tokens

END = 9


def counts(spark, folder, block_tokens):
    rows = count_tokens(spark, str(folder), END, block_tokens=block_tokens).collect()
    return sorted((r.path.rsplit("/", 1)[1], r.place, r.start, r.n_tokens) for r in rows)


@pytest.mark.parametrize("block_tokens", [1, 2, 3, 7, 1000])
def test_documents_may_cross_any_number_of_blocks(spark, tmp_path, block_tokens):
    np.array([1, 2, END, END, 3, 4, 5, 6, 7, 8, END, 1], "<u2").tofile(tmp_path / "a.bin")
    np.array([2, 2, END], "<u2").tofile(tmp_path / "b.bin")
    np.array([5, 5, 5, 5], "<u2").tofile(tmp_path / "c.bin")
    (tmp_path / "d.bin").write_bytes(b"")
    assert counts(spark, tmp_path, block_tokens) == [
        ("a.bin", 0, 0, 2),
        ("a.bin", 1, 3, 0),
        ("a.bin", 2, 4, 6),
        ("a.bin", 3, 11, 1),
        ("b.bin", 0, 0, 2),
        ("c.bin", 0, 0, 4),
    ]
