"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from tests.llm.corpus import ODD, documents, prose
from thermohub.llm import shingle_join
from thermohub.llm.shingle_join import least_agreeing, near_copies, runs_for


def edited(words: list[str], edits: int, seed: int) -> str:
    changed = list(words)
    for at in random.Random(seed).sample(range(len(words)), edits):
        changed[at] = f"new{seed}"
    return " ".join(changed)


def brute_force(rows: list[tuple]) -> dict:
    """Links and smallest linked id per document, by comparing every two of them."""
    sets = []
    for _, text in rows:
        words = (text or "").split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    near = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    links = [{j for j in range(len(rows)) if j != i and near(sets[i], sets[j])} for i in range(len(rows))]
    found = {}
    for i, (doc_id, _) in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            more = links[open_.pop()] - reached
            reached |= more
            open_ += more
        found[doc_id] = (len(links[i]), min((rows[j][0] for j in reached if rows[j][0] is not None), default=None))
    return found


@pytest.mark.parametrize("small", [1000, 3])
def test_links_and_groups_equal_those_of_all_pairs(spark, small):
    rows = [*ODD, (200, " ".join(prose(99, 9000))), (201, edited(prose(99, 9000), 50, 1))]
    for group in range(6):
        words = prose(group, 120)
        rows += [(group * 10 + k, edited(words, k, 31 * group + k)) for k in range(7)]
    result = near_copies(documents(spark, rows), small=small).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_links, r.component_id) for r in result} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_a_large_group_of_copies_counts_in_full(spark):
    text = " ".join(prose(1, 60))
    result = near_copies(documents(spark, [(i, text) for i in range(3000)])).distinct()
    assert {(r.n_links, r.component_id) for r in result.select("n_links", "component_id").distinct().collect()} == {(2999, 0)}


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_copies(documents(spark, [])).count() == 0


def test_more_recall_takes_more_runs():
    assert runs_for(0.9, 0.8) < runs_for(0.9999, 0.8)


def test_only_texts_with_a_likely_partner_are_compared_in_full(spark, monkeypatch):
    """Texts that merely share a line meet in many groups; their sets must not be sent to each of these."""
    compared, compare = [], shingle_join.compare_cells

    def counting(dealt, payload, *how, **more):
        if "shingles" in payload.columns:
            compared.append({r.id for r in dealt.join(payload, "id").select("id").collect()})
        return compare(dealt, payload, *how, **more)

    monkeypatch.setattr(shingle_join, "compare_cells", counting)
    line = " ".join(prose(7, 40))
    rows = [(i, f"{line} {' '.join(prose(100 + i, 60))}") for i in range(60)]
    rows += [(100 + k, edited(prose(5, 120), k, k)) for k in range(3)]
    result = near_copies(documents(spark, rows)).where("n_links > 0").collect()
    assert {r.doc_id for r in result} == {100, 101, 102}
    assert len(compared[0]) == 3


def test_few_similar_pairs_have_less_agreeing_tokens():
    assert least_agreeing(39, 0.8, 1e-5) < least_agreeing(39, 0.8, 1e-2) < 0.8 * 39
    assert least_agreeing(10, 0.8, 0) == 0
