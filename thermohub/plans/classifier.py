"""Jobs around the anomaly classifier: registry, training, evaluation and scoring."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.functions.envelope import body_text, device_id, hour_start, utc_date, utc_hour
from thermohub.functions.payload import is_reading, reading_fields, with_payload
from thermohub.functions.scoring import (
    FEATURE_NAMES,
    TELEMETRY_FEATURES,
    TRAINING_FEATURES,
    LinearModel,
    prediction,
    score_columns,
)
from thermohub.operators import forecast
from thermohub.operators import model as clf
from thermohub.operators.drift import feature_drift
from thermohub.operators.messages import distinct_positions
from thermohub.operators.readings import readings
from thermohub.sources import sinks, tables
from thermohub.sources.workspace import run_folder


class Registry:
    """A model registry table at a path; a single writer appends new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def seeded(cls, spark: SparkSession, path: str, rows: DataFrame) -> Registry:
        """The registry at ``path``, created from ``rows`` only when none is stored there yet."""
        if not sinks.path_exists(spark, path):
            sinks.stage_table(rows.select(*tables.MODEL_REGISTRY.names), path)
        return cls(spark, path)

    def find(self, name: str, description: str) -> DataFrame:
        """Rows of ``name`` registered with exactly ``description``."""
        return self.read().where((F.col("name") == F.lit(name)) & (F.col("description") == F.lit(description)))

    def read(self) -> DataFrame:
        return sinks.scan_table(self.spark, self.path, schema=tables.MODEL_REGISTRY)

    def publish(self, model: LinearModel, description: str | None) -> DataFrame:
        """Append ``model`` as the next version of its name; returns the new row."""
        version = clf.next_version(self.read(), model.name)
        versioned = LinearModel(
            name=model.name, version=version, features=model.features, coefficients=model.coefficients,
            intercept=model.intercept, path=model.path or f"models/{model.name}/{version}",
            tags=dict(model.tags) or dict(clf.MODEL_TAGS),
        )
        row = clf.registry_row(self.spark, tables.MODEL_REGISTRY, versioned, description)
        sinks.append_table(row, self.path)
        return row


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.model_registry(spark, data_dir)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.labelled_rows(tables.anomaly_training(spark, data_dir))


def latest_model_lookup(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Newest version of each model name; asking for an unknown name is an error."""
    latest = clf.latest_versions(_registry(spark, data_dir))
    if name is not None:
        clf.resolve_model(_registry(spark, data_dir), name)
        latest = latest.where(F.col("name") == F.lit(name))
    return latest


def anomaly_predict(
    spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME, version: int | None = None
) -> DataFrame:
    """A registered version's margin, class and confidence for every labelled row."""
    model = clf.resolve_model(_registry(spark, data_dir), name, version)
    return tables.anomaly_training(spark, data_dir).select("row_id", *score_columns(model, TRAINING_FEATURES))


def _scored_labelled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = clf.resolve_model(_registry(spark, data_dir), name)
    return clf.predict(_labelled(spark, data_dir), model, TRAINING_FEATURES)


def model_accuracy(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """Accuracy of the newest version on all labelled rows."""
    return clf.accuracy_of(clf.confusion(_scored_labelled(spark, data_dir, name)))


def confusion_counts(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """True/false positives and negatives of the newest version, all four cells present."""
    return clf.confusion_grid(clf.confusion(_scored_labelled(spark, data_dir, name)))


def per_class_report(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """Per-class precision, recall, F1 and support of the newest version."""
    return clf.per_class_report(clf.confusion(_scored_labelled(spark, data_dir, name)))


def report_averages(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """Macro and support-weighted averages of the per-class report."""
    return clf.report_averages(per_class_report(spark, data_dir, name))


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "evaluation",
    name: str = clf.MODEL_NAME,
    run_metrics_path: str | None = None,
) -> DataFrame:
    """The classification report of the newest version, appended to a run_metrics table."""
    report = clf.evaluation_report(clf.confusion(_scored_labelled(spark, data_dir, name)), run_id)
    path = run_metrics_path or f"{run_folder(spark, 'run-metrics')}/run_metrics"
    log_run_metrics(report, path)
    return read_run_metrics(spark, path).where(F.col("run_id") == F.lit(run_id)).select(*report.columns)


def log_run_metrics(report: DataFrame, path: str) -> None:
    """Store a run's report in the run_metrics table; a rerun of the same run id replaces its rows."""
    sinks.replace_partitions(report, path, ["run_id"])


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    return sinks.scan_table(spark, path, schema=tables.RUN_METRICS)


def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Reproducible 75/25 split of the labelled rows."""
    return clf.train_test_split(_labelled(spark, data_dir).select("row_id"), "row_id", test_size, seed)


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Weights of the L2 logistic regression fitted on all usable labelled rows."""
    model, _fitted, counts = clf.fit_classifier(tables.anomaly_training(spark, data_dir), c)
    row = (model.coefficients[0], model.coefficients[1], model.intercept, sum(counts.values()), counts.get(1, 0))
    return spark.createDataFrame(
        [row], "coef_temperature double, coef_humidity double, intercept double, n_rows bigint, n_positive bigint"
    )


def model_version_comparison(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """Every registered version of a name evaluated on the labelled rows in one pass."""
    models = clf.model_versions(_registry(spark, data_dir), name)
    return clf.compare_versions(_labelled(spark, data_dir), models, TRAINING_FEATURES)


def training_set_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage usable labelled rows as the training set; unusable rows go aside with a reason."""
    out_dir = out_dir or run_folder(spark, "training-set")
    flagged = clf.training_set_stage(tables.anomaly_training(spark, data_dir))
    sinks.stage_table(flagged.where("usable").drop("usable", "reason"), f"{out_dir}/training_set")
    sinks.stage_table(flagged.where("not usable"), f"{out_dir}/training_rejects")
    return flagged


def model_publish(
    spark: SparkSession,
    data_dir: str,
    name: str = clf.MODEL_NAME,
    description: str | None = "refit on all labelled rows",
    features: Sequence[str] = FEATURE_NAMES,
    coefficients: Sequence[float] | None = None,
    intercept: float | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Register a classifier as the next version of its name and save it for loading.

    Without coefficients, the classifier is fitted on all usable labelled rows.
    The registry is a table under ``work_dir`` seeded from the given registry.
    """
    work_dir = work_dir or run_folder(spark, "publish")
    fitted = None
    if coefficients is None or intercept is None:
        fitted_model, fitted, _counts = clf.fit_classifier(tables.anomaly_training(spark, data_dir), features=features)
        coefficients, intercept = fitted_model.coefficients, fitted_model.intercept
    registry = Registry.seeded(spark, f"{work_dir}/registry", _registry(spark, data_dir))
    version = clf.next_version(registry.read(), name)
    path = f"{work_dir}/models/{name}/{version}"
    model = LinearModel(name, version, tuple(features), tuple(float(c) for c in coefficients), float(intercept), path, dict(clf.MODEL_TAGS))
    save_model(spark, model, path, fitted)
    return registry.publish(model, description).drop("registered_at")


def save_model(spark: SparkSession, model: LinearModel, path: str, fitted=None) -> None:
    """Persist a model so it can be loaded again: the fitted pipeline, or its weights as a table."""
    if fitted is not None:
        fitted.write().overwrite().save(f"{path}/pipeline")
    weights = spark.createDataFrame(
        [(model.name, model.version, list(model.features), list(model.coefficients), model.intercept)],
        "name string, version int, features array<string>, coefficients array<double>, intercept double",
    )
    sinks.stage_table(weights, f"{path}/weights")


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model saved by ``save_model``."""
    row = sinks.scan_table(spark, f"{path}/weights").collect()[0]
    return LinearModel(row["name"], row["version"], tuple(row["features"]), tuple(row["coefficients"]), row["intercept"], path)


def anomaly_model_training(
    spark: SparkSession,
    data_dir: str,
    name: str = clf.MODEL_NAME,
    run_id: str | None = None,
    test_size: float = 0.25,
    seed: int = 0,
    c: float = 1.0,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage, split, fit, evaluate, save and register the classifier as one job."""
    work_dir = work_dir or run_folder(spark, "training")
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    training_set_stage(spark, data_dir, work_dir)
    staged = sinks.scan_table(spark, f"{work_dir}/training_set", schema=tables.ANOMALY_TRAINING)
    # The split is stored beside the staged set: it is computed once, read by the fit
    # and the evaluation, and records which rows were held out.
    sinks.stage_table(clf.train_test_split(staged, "row_id", test_size, seed), f"{work_dir}/training_split")
    split = sinks.scan_table(spark, f"{work_dir}/training_split")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fitted_model, fitted, counts = clf.fit_classifier(train, c, name=name)
    # at most classes x classes rows
    conf_rows = clf.confusion(clf.predict(test, fitted_model, TRAINING_FEATURES)).collect()
    conf = spark.createDataFrame(conf_rows, "label int, prediction int, n bigint")
    report = clf.evaluation_report(conf, run_id)
    log_run_metrics(report, f"{work_dir}/run_metrics")
    acc_row = clf.accuracy_of(conf).collect()[0]
    registry = Registry.seeded(spark, f"{work_dir}/registry", _registry(spark, data_dir))
    # A retried run finds the version it already registered instead of adding another.
    description = f"trained in {run_id}"
    earlier = registry.find(name, description).select("version").collect()
    version = earlier[0]["version"] if earlier else clf.next_version(registry.read(), name)
    path = f"{work_dir}/models/{name}/{version}"
    model = LinearModel(
        name, version, fitted_model.features, fitted_model.coefficients, fitted_model.intercept, path, dict(clf.MODEL_TAGS)
    )
    save_model(spark, model, path, fitted)
    if not earlier:
        registry.publish(model, description)
    row = (name, version, list(model.features), list(model.coefficients), model.intercept,
           sum(counts.values()), int(acc_row["n_rows"]), float(acc_row["accuracy"]))
    return spark.createDataFrame(
        [row],
        "name string, version int, features array<string>, coefficients array<double>, intercept double, "
        "n_train bigint, n_test bigint, accuracy double",
    )


def _scored_readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = clf.resolve_model(_registry(spark, data_dir), name)
    r = readings(tables.hub_messages(spark, data_dir), keep_without_device=True)
    m = model.margin(TELEMETRY_FEATURES)
    return r.select(
        "partition", "offset", "device_id", "enqueued_time", "temperature", "humidity",
        F.lit(model.version).alias("model_version"), prediction(m).alias("prediction"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(m)))).alias("probability"),
    )


def score_with_latest_model(
    spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME, out_path: str | None = None
) -> DataFrame:
    """Score every usable reading with the newest model and store it partitioned by arrival date and hour."""
    scored = _scored_readings(spark, data_dir, name)
    out_path = out_path or f"{run_folder(spark, 'scored')}/scored_readings"
    stored = scored.withColumn("date_enqueued", utc_date("enqueued_time")).withColumn(
        "hour_enqueued", utc_hour("enqueued_time")
    )
    sinks.replace_partitions(stored, out_path, ["date_enqueued", "hour_enqueued"])
    return sinks.scan_table(spark, out_path).select(*scored.columns)


def continuous_training(
    spark: SparkSession,
    data_dir: str,
    estimators: Mapping[str, Callable[..., Pipeline]] = clf.ESTIMATORS,
    name: str = clf.MODEL_NAME,
    run_id: str | None = None,
    test_size: float = 0.25,
    seed: int = 0,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit every estimator, compare them with the deployed model on one holdout, and publish the best if it is better.

    Returns a row per candidate. Their reports go to the run metrics as ``<run id>/<candidate>``. A
    run that is repeated under its run id publishes nothing twice. Where no candidate is better, the
    registry stays as it is.
    """
    work_dir = work_dir or run_folder(spark, "continuous-training")
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    description = f"trained in {run_id}"
    training_set_stage(spark, data_dir, work_dir)
    staged = sinks.scan_table(spark, f"{work_dir}/training_set", schema=tables.ANOMALY_TRAINING)
    sinks.stage_table(clf.train_test_split(staged, "row_id", test_size, seed), f"{work_dir}/training_split")
    split = sinks.scan_table(spark, f"{work_dir}/training_split")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")

    registry = Registry.seeded(spark, f"{work_dir}/registry", _registry(spark, data_dir))
    others = registry.read().where(~F.coalesce(F.col("description") == F.lit(description), F.lit(False)))
    earlier = registry.find(name, description).select("version").first()
    n_train = train.count()
    fits = {candidate: clf.fit_classifier(train, name=name, pipeline=make)[:2] for candidate, make in estimators.items()}
    models = {candidate: model for candidate, (model, _) in fits.items()}
    if not others.where(F.col("name") == F.lit(name)).isEmpty():
        models["deployed"] = clf.resolve_model(others, name)

    accuracy, n_test = {}, 0
    for candidate, model in models.items():
        # at most classes x classes rows
        counts = clf.confusion(clf.predict(test, model, TRAINING_FEATURES)).collect()
        conf = spark.createDataFrame(counts, "label int, prediction int, n bigint")
        log_run_metrics(clf.evaluation_report(conf, f"{run_id}/{candidate}"), f"{work_dir}/run_metrics")
        n_test = sum(row["n"] for row in counts)
        accuracy[candidate] = sum(row["n"] for row in counts if row["label"] == row["prediction"]) / n_test

    best = min(fits, key=lambda candidate: (-accuracy[candidate], candidate), default=None)
    version = None
    if best is not None and accuracy[best] > accuracy.get("deployed", -1.0):
        version = earlier["version"] if earlier else clf.next_version(registry.read(), name)
        path = f"{work_dir}/models/{name}/{version}"
        model = replace(models[best], version=version, path=path)
        save_model(spark, model, path, fits[best][1])
        if not earlier:
            registry.publish(model, description)
    rows = [
        (
            candidate, 0 if candidate == "deployed" else n_train, n_test, accuracy[candidate],
            version is not None and candidate == best,
            model.version if candidate == "deployed" else version if candidate == best else None,
        )
        for candidate, model in models.items()
    ]
    return spark.createDataFrame(
        rows, "candidate string, n_train bigint, n_test bigint, accuracy double, published boolean, version int"
    )


def anomaly_rate_by_device_hour(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """Share of readings the newest model flags, per device and arrival hour."""
    scored = _scored_readings(spark, data_dir, name)
    return (
        scored.groupBy("device_id", hour_start("enqueued_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("prediction").cast("bigint").alias("n_anomalies"))
        .withColumn("anomaly_rate", F.col("n_anomalies") / F.col("n_readings"))
    )


def edge_prediction_agreement(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME) -> DataFrame:
    """How often each gateway's on-device prediction agrees with the newest registered model."""
    model = clf.resolve_model(_registry(spark, data_dir), name)
    rows = with_payload(tables.hub_messages(spark, data_dir), body_text(), reading_fields({"prediction": "int"})).select(
        "partition", "offset", device_id().alias("device_id"), "p"
    ).where(is_reading(F.col("p")) & F.col("p.prediction").isin(0, 1))
    cloud = prediction(model.margin({"ambient_temperature": "p.temperature", "ambient_humidity": "p.humidity"}))
    scored = distinct_positions(
        rows.select("partition", "offset", "device_id", (cloud == F.col("p.prediction")).alias("agree"))
    )
    return (
        scored.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count(F.when(F.col("agree"), 1)).alias("n_agree"))
        .withColumn("agreement_rate", F.col("n_agree") / F.col("n_scored"))
    )


def maintenance_forecast(spark: SparkSession, data_dir: str, limit: float = 0.5, name: str = clf.MODEL_NAME) -> DataFrame:
    """When each device's share of anomalous readings will reach ``limit``, to plan its maintenance."""
    scored = _scored_readings(spark, data_dir, name).where("device_id is not null")
    return forecast.maintenance_forecast(scored.withColumn("day", utc_date("enqueued_time")), limit)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's live readings are from the training readings, to know when to retrain."""
    live = readings(tables.hub_messages(spark, data_dir), keep_without_device=True)
    live = live.withColumn("day", utc_date("enqueued_time")).unpivot("day", ["temperature", "humidity"], "feature", "value")
    training = tables.anomaly_training(spark, data_dir).select(
        *[F.col(trained).cast("double").alias(measured) for trained, measured in TELEMETRY_FEATURES.items()]
    )
    training = training.unpivot([], ["temperature", "humidity"], "feature", "value")
    return feature_drift(live, training.where("value is not null and not isnan(value)"))
