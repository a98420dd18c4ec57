"""The stages of the corpus pipeline over a small corpus with repeated rows, repeated ids and clashing columns."""

import shutil
from collections import Counter

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.corpus import ODD, documents, prose
from thermohub.llm.storage import stored


def stage(spark, function, rows):
    docs = stored(documents(spark, rows).withColumnsRenamed({"kept": "quality_score", "row": "target"}), "docs")
    kept = function(spark, docs, "")
    assert kept.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in kept.collect())


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(1, "a b"), (2, "a  b"), (2, "unique"), (3, "again"), (3, "again"), (None, "x y"), (None, "x y"), (None, "a b"), (9, None), (8, "")]
    want = {(1, "a b"), (2, "unique"), (3, "again"), (None, "x y"), (8, "")}
    assert stage(spark, corpus_pipeline.drop_exact_copies, rows) == Counter(want)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = prose(1, 100)
    near, other = " ".join([*text[:-1], "changed"]), " ".join(prose(2, 100))
    rows = [(5, " ".join(text)), (7, near), (7, other), (8, None), (8, None), (None, near)]
    assert stage(spark, corpus_pipeline.drop_near_copies, rows) == Counter([(5, " ".join(text)), (7, other), (8, None), (8, None)])


def test_all_stages_over_a_stored_corpus(spark, tmp_path):
    good = spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet"))
    odd = good.limit(3).unionByName(documents(spark, ODD).select("doc_id", "text", "lang", "source", "n_chars"), allowMissingColumns=True)
    good.unionByName(odd.select(good.columns)).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(data_root() / "sf0.001" / "labels.parquet", tmp_path / "labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*good.columns, "token_ids"]
    rows = result.collect()
    assert rows and all(r.text and len(r.token_ids) for r in rows)
    assert max(Counter((r.doc_id, r.text) for r in rows).values()) <= 3


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
