"""Jobs that write: model files, registry, run metrics, staged tables, backfilled partitions, stream positions."""

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import data_root
from thermohub.operators import model as clf
from thermohub.plans import classifier, streams
from thermohub.sources import sinks, tables


def _dir(name="sf0.01"):
    return str(data_root() / name)


def _newton(rows, steps=60):
    x = np.array([[a, b, 1.0] for a, b, _ in rows])
    y = np.array([c for _, _, c in rows], dtype=float)
    theta, d = np.zeros(3), np.diag([1.0, 1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + d, x.T @ (p - y) + d @ theta)
    return theta


def test_logistic_fit_on_table_matches_newton(spark):
    out = classifier.logistic_fit(spark, _dir()).first()
    rows = [(r.ambient_temperature, r.ambient_humidity, r.anomaly)
            for r in clf.fit_rows(tables.anomaly_training(spark, _dir())).collect()]
    want = _newton(rows)
    got = np.array([out.coef_temperature, out.coef_humidity, out.intercept])
    assert np.allclose(got, want, rtol=1e-4)
    assert out.n_rows == len(rows) and out.n_positive == sum(r[2] for r in rows)


def test_training_publishes_a_loadable_next_version(spark):
    work = tempfile.mkdtemp(prefix="train-")
    row = classifier.anomaly_model_training(spark, _dir(), run_id="r-test", work_dir=work).first()
    assert row.version == 11 and row.features == ["ambient_temperature", "ambient_humidity"]
    eligible = clf.fit_rows(tables.anomaly_training(spark, _dir())).count()
    assert row.n_test == -(-eligible // 4) and row.n_train + row.n_test == eligible
    registry = classifier.Registry(spark, f"{work}/registry").read()
    new = registry.where("name = 'temp_anomaly_clf' and version = 11").first()
    assert new.tags == {"area": "anomaly", "type": "classification"}
    assert registry.count() == tables.model_registry(spark, _dir()).count() + 1
    assert PipelineModel.load(f"{new.path}/pipeline") is not None
    assert classifier.load_model(spark, new.path).coefficients == tuple(row.coefficients)
    metrics = classifier.read_run_metrics(spark, f"{work}/run_metrics").where("run_id = 'r-test'")
    assert sorted(r.row_name for r in metrics.collect()) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    assert spark.read.parquet(f"{work}/training_set").count() == eligible


def test_retried_training_run_registers_once(spark):
    work = tempfile.mkdtemp(prefix="retry-")
    first = classifier.anomaly_model_training(spark, _dir(), run_id="r-retry", work_dir=work).first()
    again = classifier.anomaly_model_training(spark, _dir(), run_id="r-retry", work_dir=work).first()
    assert first.version == again.version == 11
    registry = classifier.Registry(spark, f"{work}/registry").read()
    assert registry.where("name = 'temp_anomaly_clf'").count() == 5
    other = classifier.anomaly_model_training(spark, _dir(), run_id="r-other", work_dir=work).first()
    assert other.version == 12


def test_holdout_fit_is_close_to_full_fit(spark):
    data = _dir("sf0.1")
    if clf.fit_rows(tables.anomaly_training(spark, data)).count() < 10_000:
        pytest.skip("needs at least 10,000 eligible rows")
    held = classifier.anomaly_model_training(spark, data, work_dir=tempfile.mkdtemp(prefix="q-")).first()
    full = classifier.logistic_fit(spark, data).first()
    for a, b in zip(held.coefficients, (full.coef_temperature, full.coef_humidity)):
        assert abs(a - b) <= 0.05 * abs(b)


def test_publish_unknown_name_starts_at_one(spark):
    row = classifier.model_publish(spark, _dir(), name="brand_new", coefficients=[0.1, 0.2], intercept=-1.0,
                                   work_dir=tempfile.mkdtemp(prefix="pub-")).first()
    assert row.version == 1 and row.tags["type"] == "classification"


def test_unknown_model_is_an_error(spark):
    with pytest.raises(LookupError):
        classifier.anomaly_predict(spark, _dir(), name="TEMP_ANOMALY_CLF")
    with pytest.raises(LookupError):
        classifier.latest_model_lookup(spark, _dir(), name="nope")


def test_evaluation_report_appends_and_reruns_replace(spark):
    path = f"{tempfile.mkdtemp(prefix='rm-')}/run_metrics"
    classifier.evaluation_report(spark, _dir(), run_id="a", run_metrics_path=path)
    classifier.evaluation_report(spark, _dir(), run_id="b", run_metrics_path=path)
    classifier.evaluation_report(spark, _dir(), run_id="b", run_metrics_path=path)
    counts = {r.run_id: r["count"] for r in classifier.read_run_metrics(spark, path).groupBy("run_id").count().collect()}
    assert counts == {"a": 5, "b": 5}


def test_training_set_stage_outputs(spark):
    out = tempfile.mkdtemp(prefix="stage-")
    flagged = classifier.training_set_stage(spark, _dir("odd"), out)
    n_usable = flagged.where("usable").count()
    assert spark.read.parquet(f"{out}/training_set").count() == n_usable
    assert spark.read.parquet(f"{out}/training_rejects").count() == flagged.count() - n_usable


def test_backfill_touches_only_its_range_and_is_idempotent(spark):
    path = f"{tempfile.mkdtemp(prefix='bf-')}/curated"
    hub = tables.hub_messages(spark, _dir())
    from thermohub.operators.readings import curated_telemetry

    sinks.replace_partitions(curated_telemetry(hub).withColumn("temperature", F.lit(-1.0)), path,
                             sinks.CURATED_PARTITIONS)
    first = streams.curated_partition_backfill(spark, _dir(), "2026-03-10", "2026-03-11", table_path=path)
    n1 = first.count()
    again = streams.curated_partition_backfill(spark, _dir(), "2026-03-10", "2026-03-11", table_path=path)
    assert again.count() == n1 > 0
    table = streams.curated_table(spark, path)
    inside = table.where("date_enqueued between '2026-03-10' and '2026-03-11'")
    assert inside.where("temperature = -1.0").count() == 0
    assert table.where("date_enqueued < '2026-03-10' and temperature <> -1.0").count() == 0
    assert table.count() == hub.count()


def test_start_positions(spark):
    assert streams.stream_start_position(spark, _dir(), position="latest").count() == 0
    hub = tables.hub_messages(spark, _dir())
    cut = hub.where("partition = 0").approxQuantile("offset", [0.5], 0.0)[0]
    got = streams.stream_start_position(spark, _dir(), start_offsets={0: int(cut)})
    want = hub.where(f"partition <> 0 or offset >= {int(cut)}").count()
    assert got.count() == want


def test_debug_view(spark):
    df = streams.hub_to_curated_ingest(spark, _dir("sf0.001"), debug_view="curated_debug")
    assert df.count() == tables.hub_messages(spark, _dir("sf0.001")).count()
    assert spark.table("curated_debug").count() == df.count()
