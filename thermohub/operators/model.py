"""The anomaly classifier: registry, split, fit, scoring and evaluation.

Training runs on MLlib over partitioned data; scoring applies the resolved
model as literals inside a projection; evaluation reduces predictions to a
confusion table (at most classes x classes rows) before any report is built.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermohub.functions.scoring import FEATURE_NAMES, LinearModel, check_features, prediction

MODEL_NAME = "temp_anomaly_clf"
LABEL = "anomaly"
MODEL_TAGS = {"area": "anomaly", "type": "classification"}

_SPLIT_BUCKET_BITS = 16


# ---------------------------------------------------------------- registry


def latest_versions(registry: DataFrame) -> DataFrame:
    """The newest version of each model name (names compared exactly, versions as numbers)."""
    cols = ["name", "version", "features", "coefficients", "intercept", "registered_at"]
    return (
        registry.groupBy("name")
        .agg(F.max_by(F.struct(*cols), "version").alias("m"))
        .select(*[F.col("m." + c).alias(c) for c in cols])
    )


def _to_model(row) -> LinearModel:
    return LinearModel(
        name=row["name"],
        version=int(row["version"]),
        features=tuple(row["features"]),
        coefficients=tuple(float(c) for c in row["coefficients"]),
        intercept=float(row["intercept"]),
        path=row["path"] if "path" in row else None,
        tags=dict(row["tags"] or {}) if "tags" in row else {},
    )


def resolve_model(registry: DataFrame, name: str = MODEL_NAME, version: int | None = None) -> LinearModel:
    """The requested (default: newest) version of a model; an error when it is not registered."""
    rows = registry.where(F.col("name") == F.lit(name))
    if version is not None:
        rows = rows.where(F.col("version") == F.lit(int(version)))
    found = rows.orderBy(F.desc("version")).limit(1).collect()
    if not found:
        what = f"version {version} of model {name!r}" if version is not None else f"model {name!r}"
        raise LookupError(f"{what} is not registered")
    return _to_model(found[0])


def model_versions(registry: DataFrame, name: str = MODEL_NAME) -> list[LinearModel]:
    """Every registered version of a name, oldest first."""
    rows = registry.where(F.col("name") == F.lit(name)).orderBy("version").collect()
    if not rows:
        raise LookupError(f"model {name!r} is not registered")
    return [_to_model(r) for r in rows]


def versions_in_force(registry: DataFrame, name: str = MODEL_NAME) -> list[tuple[int, LinearModel]]:
    """The versions that were the highest when they were registered, oldest first.

    Each comes with its registration time in microseconds. An unregistered name is an error.
    """
    rows = registry.where(F.col("name") == F.lit(name)).withColumn("since", F.unix_micros("registered_at"))
    found: list[tuple[int, LinearModel]] = []
    for row in rows.orderBy("since", "version").collect():
        if not found or row["version"] > found[-1][1].version:
            found.append((row["since"], _to_model(row)))
    if not found:
        raise LookupError(f"model {name!r} is not registered")
    return found


def next_version(registry: DataFrame, name: str) -> int:
    """One more than the highest version of exactly ``name``, else 1."""
    top = registry.where(F.col("name") == F.lit(name)).agg(F.max("version")).collect()[0][0]
    return 1 if top is None else int(top) + 1


def registry_row(
    spark: SparkSession,
    schema: T.StructType,
    model: LinearModel,
    description: str | None,
    registered_at=None,
) -> DataFrame:
    """A one-row registry frame for ``model``."""
    values = {
        "name": model.name,
        "version": model.version,
        "description": description,
        "tags": dict(model.tags) or dict(MODEL_TAGS),
        "features": list(model.features),
        "coefficients": [float(c) for c in model.coefficients],
        "intercept": float(model.intercept),
        "path": model.path,
        "registered_at": registered_at,
    }
    row = tuple(values.get(f.name) for f in schema.fields)
    df = spark.createDataFrame([row], schema)
    if registered_at is None and "registered_at" in schema.names:
        df = df.withColumn("registered_at", F.current_timestamp())
    return df


# ---------------------------------------------------------------- data


def labelled_rows(training: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL) -> DataFrame:
    """Rows with every feature and the label present."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return training.where(cond)


def fit_rows(training: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL) -> DataFrame:
    """Rows the fit can use: present, non-NaN features and a 0/1 label."""
    cond = F.col(label).isin(0, 1)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return training.where(cond)


def training_set_stage(training: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL) -> DataFrame:
    """Every labelled row with ``usable`` and the first failing check as ``reason``."""
    null_feature = F.lit(False)
    nan_feature = F.lit(False)
    for f in features:
        null_feature = null_feature | F.col(f).isNull()
        nan_feature = nan_feature | F.isnan(f)
    reason = (
        F.when(null_feature, F.lit("null_feature"))
        .when(nan_feature, F.lit("nan_feature"))
        .when(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)), F.lit("bad_label"))
    )
    return training.select("row_id", *features, label, reason.isNull().alias("usable"), reason.alias("reason"))


def train_test_split(df: DataFrame, key: str = "row_id", test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exactly ``ceil(test_size * n)`` test rows.

    Rows are ranked by a seeded 64-bit hash of the key (ties by key), which does
    not depend on values, partitioning or order. The cut is found exactly with a
    histogram over the hash's top bits (at most 65,536 counts, broadcast), and
    only rows of the one bucket straddling the cut are ranked individually.
    """
    n = df.count()
    k = math.ceil(test_size * n)
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    rows = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - _SPLIT_BUCKET_BITS))
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.coalesce(F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stats = counts.withColumn("_before", before)
    tagged = rows.join(F.broadcast(stats), "_b")
    whole = tagged.where((F.col("_before") + F.col("_cnt") <= k) | (F.col("_before") >= k)).withColumn(
        "split", F.when(F.col("_before") + F.col("_cnt") <= k, F.lit("test")).otherwise(F.lit("train"))
    )
    edge = tagged.where((F.col("_before") < k) & (F.col("_before") + F.col("_cnt") > k))
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))).withColumn(
        "split", F.when(F.col("_before") + F.col("_r") <= k, F.lit("test")).otherwise(F.lit("train"))
    )
    keep = df.columns + ["split"]
    return whole.select(*keep).unionByName(ranked.select(*keep))


# ---------------------------------------------------------------- fit


def feature_label_project(df: DataFrame, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL) -> DataFrame:
    """(features, label): the feature vector in registry order and the label as a double."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(
        fit_rows(df, features, label)
    )
    return assembled.select("features", F.col(label).cast("double").alias("label"))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def logistic_pipeline(n_rows: int, c: float = 1.0, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL) -> Pipeline:
    """L2 logistic regression minimising ``sum(log-loss) + |w|^2 / (2c)`` with an unpenalised intercept.

    MLlib minimises ``mean(loss) + regParam/2 |w|^2``, so ``regParam = 1/(c n)``;
    features stay unscaled in the penalty (``standardization=False``).
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        regParam=1.0 / (c * n_rows),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial",
        maxIter=1000,
        tol=1e-12,
    )
    return Pipeline(stages=[assembler, lr])


def svm_pipeline(
    n_rows: int, c: float = 1.0, features: Sequence[str] = FEATURE_NAMES, label: str = LABEL
) -> Pipeline:
    """A linear support vector machine on assembled features, with the same penalty as the logistic fit."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, LinearSVC(featuresCol="features", labelCol=label, regParam=1.0 / (c * n_rows), maxIter=200)])


#: Estimators by name. Each makes a pipeline whose last stage, once fitted, has weights and an intercept.
ESTIMATORS: dict[str, Callable[..., Pipeline]] = {"logistic": logistic_pipeline, "linear_svm": svm_pipeline}


def fit_classifier(
    train: DataFrame,
    c: float = 1.0,
    features: Sequence[str] = FEATURE_NAMES,
    label: str = LABEL,
    name: str = MODEL_NAME,
    pipeline: Callable[..., Pipeline] = logistic_pipeline,
) -> tuple[LinearModel, PipelineModel, dict[int, int]]:
    """Fit a linear classifier; an error when the rows hold fewer than two classes.

    ``pipeline`` takes the number of rows, c, the features and the label, as ``logistic_pipeline`` does.
    """
    rows = fit_rows(train, features, label).select(*features, F.col(label).cast("double").alias(label))
    counts = class_counts(rows, label)
    if len([v for v in counts.values() if v > 0]) < 2:
        raise ValueError(f"training rows hold a single class: {sorted(counts)}")
    fitted = pipeline(sum(counts.values()), c, features, label).fit(rows)
    last = fitted.stages[-1]
    model = LinearModel(
        name=name,
        version=0,
        features=tuple(features),
        coefficients=tuple(float(x) for x in last.coefficients.toArray()),
        intercept=float(last.intercept),
        tags=dict(MODEL_TAGS),
    )
    return model, fitted, {int(k): v for k, v in counts.items()}


# ---------------------------------------------------------------- evaluation


def predict(df: DataFrame, model: LinearModel, columns: Mapping[str, str], label: str = LABEL) -> DataFrame:
    """Add the model's prediction to labelled rows."""
    return df.withColumn("prediction", prediction(model.margin(columns)))


def confusion(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, prediction, n) over scored rows; a tiny table."""
    return scored.groupBy(F.col(label).alias("label"), F.col("prediction")).agg(F.count(F.lit(1)).alias("n"))


def confusion_grid(conf: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Every (label, prediction) pair of ``classes`` with zero counts filled in."""
    spark = conf.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    return grid.join(conf, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def accuracy_of(conf: DataFrame) -> DataFrame:
    return conf.agg(
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).cast("bigint").alias("n_correct"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_report(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class seen among labels or predictions."""
    as_label = conf.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp")
    )
    as_pred = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    joined = as_label.join(as_pred, "c", "full").select(
        "c",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    out = joined.select(F.col("c").cast("string").alias("class_label"), p.alias("precision"), r.alias("recall"), F.col("support").cast("double").alias("support"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class_label", "precision", "recall", f1.alias("f1_score"), "support")


def report_averages(per_class: DataFrame) -> DataFrame:
    """'macro avg' (plain means) and 'weighted avg' (support-weighted means); support is the total."""
    total = F.sum("support")
    macro = per_class.agg(
        F.lit("macro avg").alias("row_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1_score").alias("f1_score"),
        total.alias("support"),
    )
    weighted = per_class.agg(
        F.lit("weighted avg").alias("row_name"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _ratio(F.sum(F.col("f1_score") * F.col("support")), total).alias("f1_score"),
        total.alias("support"),
    )
    return macro.unionByName(weighted)


def evaluation_report(conf: DataFrame, run_id: str) -> DataFrame:
    """The run's report table: class rows, accuracy (repeated in every column) and both averages."""
    per_class = per_class_report(conf)
    classes = per_class.select(F.col("class_label").alias("row_name"), "precision", "recall", "f1_score", "support")
    acc = accuracy_of(conf).select(
        F.lit("accuracy").alias("row_name"),
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("recall"),
        F.col("accuracy").alias("f1_score"),
        F.col("accuracy").alias("support"),
    )
    return (
        classes.unionByName(acc)
        .unionByName(report_averages(per_class))
        .select(F.lit(run_id).alias("run_id"), "row_name", "precision", "recall", "f1_score", "support")
    )


def compare_versions(labelled: DataFrame, models: Sequence[LinearModel], columns: Mapping[str, str], label: str = LABEL) -> DataFrame:
    """Accuracy, class-1 precision and recall of every version in one pass over the rows."""
    versions = []
    for m in models:
        check_features(m)
        weights = dict(zip(m.features, m.coefficients, strict=True))
        parts = [F.lit(float(weights.get(name, 0.0))).alias(name) for name in columns]
        versions.append(F.struct(F.lit(m.version).alias("version"), F.lit(float(m.intercept)).alias("intercept"), *parts))
    margin = F.col("m.intercept")
    for name, column in columns.items():
        margin = margin + F.col(f"m.{name}") * F.col(column).cast("double")
    scored = labelled.select("*", F.explode(F.array(*versions)).alias("m")).withColumn("p", prediction(margin))
    total = lambda cond: F.sum(F.when(cond, 1).otherwise(0))
    hits = total((F.col("p") == 1) & (F.col(label) == 1))
    return scored.groupBy(F.col("m.version").alias("version")).agg(
        _ratio(total(F.col("p") == F.col(label)), F.count(F.lit(1))).alias("accuracy"),
        _ratio(hits, total(F.col("p") == 1)).alias("precision_1"),
        _ratio(hits, total(F.col(label) == 1)).alias("recall_1"),
        F.count(F.lit(1)).alias("n_rows"),
    )
