"""The mix meets its targets, takes no document too often and repeats itself exactly."""

from collections import Counter

import pytest

from tests.llm.corpus import ODD, documents, prose
from thermohub.llm.source_mixing import SplittingTree, draw_mix, mix_sources, target_sizes


def corpus(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 40)), ["big", "mid", "small", None][min(i % 9 // 3, 3) if i % 11 else 3]) for i in range(900)]
    return documents(spark, rows + ODD)


def test_targets_share_everything_and_stop_at_three_times_a_size():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert target_sizes([10, 1000, 5], [5, 2, 1]) == [30.0, 970.0, 15.0]
    assert target_sizes([0, 8], [5, 2]) == [0.0, 8.0]
    assert target_sizes([], []) == []


def test_the_tree_deals_out_exactly_the_quotas():
    tree = SplittingTree([50, 7, 0, 143], shards=9)
    shards = Counter(tree.shard(s, place) for s, quota in enumerate([50, 7, 0, 143]) for place in range(quota))
    assert set(shards) == set(range(9)) and max(shards.values()) - min(shards.values()) <= 1


@pytest.mark.parametrize("block_words", [250_000, 800])
def test_each_source_comes_near_its_target(spark, block_words):
    rows = draw_mix(corpus(spark), block_words=block_words).collect()
    assert len(rows) == 907
    taken = Counter()
    for r in rows:
        taken[r.document.source] += r["size"] * len(r.shards)
        assert len(r.shards) <= 3
    for source, target in {(r.document.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 0.02 * target + 5
    assert sum({r.document.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_reruns_agree_and_keep_the_columns(spark):
    docs = corpus(spark)
    first, second = mix_sources(docs), mix_sources(docs.repartition(3))
    assert first.columns == docs.columns
    assert {r["size"] for r in first.select("size").distinct().collect()} == {1}  # the caller's own column
    assert Counter(r.doc_id for r in first.collect()) == Counter(r.doc_id for r in second.collect())


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(documents(spark, [])).count() == 0
