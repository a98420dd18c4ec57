"""Classifier fit, split and evaluation against independent computations on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermohub.functions.scoring import TRAINING_FEATURES, LinearModel, score_columns
from thermohub.operators import model as clf

SCHEMA = "row_id long, ambient_temperature double, ambient_humidity double, anomaly int"


def _rows(n=400, seed=3):
    rng = np.random.default_rng(seed)
    t = rng.uniform(15, 40, n)
    h = rng.uniform(20, 80, n)
    z = 0.9 * t + 0.1 * h - 33 + rng.normal(0, 2, n)
    y = (z > 0).astype(int)
    return [(i, float(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(t, h, y))]


def _newton(rows, c=1.0, steps=50):
    x = np.array([[a, b, 1.0] for _, a, b, _ in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    theta = np.zeros(3)
    d = np.diag([1.0 / c, 1.0 / c, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ theta))
        g = x.T @ (p - y) + d @ theta
        hess = (x * (p * (1 - p))[:, None]).T @ x + d
        theta = theta - np.linalg.solve(hess, g)
    return theta


def test_fit_matches_newton(spark):
    rows = _rows()
    df = spark.createDataFrame(rows + [(999, None, 30.0, 1), (1000, 20.0, 30.0, None)], SCHEMA)
    model, _fitted, counts = clf.fit_classifier(df)
    want = _newton(rows)
    got = np.array([*model.coefficients, model.intercept])
    assert np.allclose(got, want, rtol=1e-4, atol=1e-6), (got, want)
    assert sum(counts.values()) == len(rows)


def test_fit_rejects_one_class(spark):
    df = spark.createDataFrame([(i, 20.0 + i, 30.0, 0) for i in range(10)], SCHEMA)
    with pytest.raises(ValueError):
        clf.fit_classifier(df)


def test_split_is_exact_stable_and_partition_free(spark):
    df = spark.createDataFrame([(i, 1.0, 1.0, i % 2) for i in range(1001)], SCHEMA)
    a = {r.row_id: r.split for r in clf.train_test_split(df, "row_id", 0.25, 0).collect()}
    b = {r.row_id: r.split for r in clf.train_test_split(df.repartition(7).orderBy(F.rand()), "row_id", 0.25, 0).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.25 * 1001)
    c = {r.row_id: r.split for r in clf.train_test_split(df, "row_id", 0.25, 1).collect()}
    assert c != a


def test_scoring_margins_and_confidence(spark):
    model = LinearModel("m", 1, ("ambient_humidity", "ambient_temperature"), (0.0, 1.0), 0.0)
    df = spark.createDataFrame([(1, 0.0, 5.0, 0), (2, 800.0, 5.0, 0), (3, -800.0, 5.0, 0), (4, None, 5.0, 0)], SCHEMA)
    out = {r.row_id: (r.prediction, r.probability) for r in df.select("row_id", *score_columns(model, TRAINING_FEATURES)).collect()}
    assert out[1] == (0, 0.5) and out[2] == (1, 1.0) and out[3] == (0, 1.0) and out[4] == (None, None)


def test_report_on_all_zero_predictions(spark):
    conf = spark.createDataFrame([(0, 0, 3), (1, 0, 1)], "label int, prediction int, n long")
    per_class = {r.class_label: r for r in clf.per_class_report(conf).collect()}
    assert per_class["0"].precision == 0.75 and per_class["0"].recall == 1.0
    assert math.isclose(per_class["0"].f1_score, 6 / 7)
    assert per_class["1"].precision == 0.0 and per_class["1"].f1_score == 0.0
    avgs = {r.row_name: r for r in clf.report_averages(clf.per_class_report(conf)).collect()}
    assert math.isclose(avgs["macro avg"].f1_score, 3 / 7)
    assert math.isclose(avgs["weighted avg"].f1_score, 9 / 14)
    report = {r.row_name: r for r in clf.evaluation_report(conf, "r1").collect()}
    assert report["accuracy"].support == 0.75 and report["accuracy"].precision == 0.75


def test_resolve_newest_and_unknown(spark):
    reg = spark.createDataFrame(
        [("m", v, [ "ambient_temperature" ], [1.0], 0.0) for v in (1, 2, 10)] + [("M", 11, ["ambient_temperature"], [1.0], 0.0)],
        "name string, version int, features array<string>, coefficients array<double>, intercept double",
    )
    assert clf.resolve_model(reg, "m").version == 10
    with pytest.raises(LookupError):
        clf.resolve_model(reg, "nope")


def test_feature_label_project_orders_features(spark):
    df = spark.createDataFrame([(1, 20.0, 40.0, 1), (2, None, 40.0, 0), (3, 21.0, 41.0, 2)], SCHEMA)
    rows = clf.feature_label_project(df).collect()
    assert len(rows) == 1 and list(rows[0].features) == [20.0, 40.0] and rows[0].label == 1.0
