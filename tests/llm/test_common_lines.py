"""Dropping common lines against a plain count of the documents that have them."""

from collections import Counter

import pytest

from tests.llm.corpus import ODD, documents, prose
from thermohub.llm.common_lines import LineRuns, drop_common_lines

WHITE = " \t\n\x0b\x0c\r"


def brute_force(rows: list[tuple], least: int) -> list[tuple]:
    low = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(WHITE)
    split = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    found = Counter(key for _, lines in split for key in {low(line) for line in lines})
    want = []
    for doc_id, lines in split:
        kept = [line for line in lines if not low(line) or found[low(line)] < least]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return want


@pytest.mark.parametrize("batches", [1, 8])
def test_lines_in_enough_documents_go(spark, batches):
    rows = [*ODD, (95, "\n\nmenu\n"), (96, "\n".join(prose(1, 5000)) + "\n Menu\t\n\n")]
    for i in range(12):
        rows.append((i, f"MENU \nown {i}\n \nmenu\n{'twice' if i < 2 else 'many' if i < 3 else 'last'}\n{'ÀB' if i % 2 else 'àb'}"))
    rows += [(200 + i, "only common") for i in range(4)] + [(300, "only common\nonly common"), (None, "only common")]
    got = [tuple(r) for r in drop_common_lines(documents(spark, rows), 4, batches).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, 4), key=str)


def test_an_empty_table_gives_an_empty_result(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_settled_lines_stay_out_of_later_runs(spark):
    runs = LineRuns(least_documents=3, level_runs=3)
    for day in range(7):
        runs.add(spark.createDataFrame([(1, 5), (2, 1), (10 + day, 2)], "line long, documents long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert {r.line for r in runs.common().collect()} == {1, 2}
    assert sum(run.where("line = 1").count() for run in runs.runs()) == 1
