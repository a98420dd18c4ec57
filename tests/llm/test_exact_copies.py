"""Exact copies against a grouping by normalised text."""

import hashlib
import re

import pytest

from tests.llm.corpus import ODD, documents, prose
from thermohub.llm.exact_copies import exact_copies


@pytest.mark.parametrize("slice_rows", [512, 2])
def test_groups_equal_those_of_the_normalised_text(spark, slice_rows):
    long = " ".join(prose(3, 20_000))
    rows = [*ODD, (1, "a  b\nc"), (2, "a b c"), (3, "a b c"), (4, "A b c"), (5, long), (6, long), (7, long + " end")]
    rows += [(100 + i, "many\tcopies") for i in range(9)]
    groups = {}
    norm = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    for doc_id, text in rows:
        groups.setdefault(norm(text), []).append(doc_id)
    want = []
    for doc_id, text in rows:
        ids = groups[norm(text)]
        keep = min((i for i in ids if i is not None), default=None)
        want.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(norm(text).encode()).hexdigest()))
    got = [tuple(r) for r in exact_copies(documents(spark, rows), slice_rows).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_an_empty_table_gives_an_empty_result(spark):
    assert exact_copies(documents(spark, [])).count() == 0
