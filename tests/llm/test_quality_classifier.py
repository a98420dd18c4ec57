"""The classifier on held-out documents and on odd tables."""

import numpy as np

from tests.llm.corpus import ODD, documents
from thermohub.llm.quality_classifier import document_quality, fit_nonnegative, fit_quality, score_quality, FEATURES
from thermohub.llm.storage import table


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = table(spark, sf001, "labels").where("quality is not null")
    rows = document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = lambda label: [r.predicted == label for r in rows if r.quality == label]
    assert np.mean(right(1)) > 0.95 and np.mean(right(0)) > 0.8


def test_odd_rows_get_a_score_and_keep_their_columns(spark):
    docs = documents(spark, [*ODD, (1, "x" * 200_000)])
    labels = spark.createDataFrame([(93, 1), (94, 0), (91, None)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    rows = scored.collect()
    assert len(rows) == len(ODD) + 1 and scored.columns == [*docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in rows)


def test_without_positives_every_score_is_even(spark):
    model = fit_nonnegative(np.empty((0, FEATURES)), np.empty((0, FEATURES)), 0.0)
    assert model.score(np.ones((2, FEATURES))).tolist() == [0.5, 0.5]
    docs = documents(spark, [])
    assert score_quality(docs, fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
