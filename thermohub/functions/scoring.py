"""Linear anomaly classifier applied as column expressions.

A registered model is a short list of feature names with one weight each and an
intercept. It is resolved once, before a job starts, and applied as literals,
so scoring is a fused projection with no join, UDF or per-row model call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry feature names in the order the classifier is trained on.
FEATURE_NAMES = ("ambient_temperature", "ambient_humidity")

# Which reading column feeds each registry feature when scoring telemetry.
TELEMETRY_FEATURES = {"ambient_temperature": "temperature", "ambient_humidity": "humidity"}

# Which column feeds each registry feature when scoring the labelled table.
TRAINING_FEATURES = {"ambient_temperature": "ambient_temperature", "ambient_humidity": "ambient_humidity"}


@dataclass(frozen=True)
class LinearModel:
    """One registered classifier version."""

    name: str
    version: int
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    path: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.features) != len(self.coefficients):
            raise ValueError(
                f"model {self.name!r} v{self.version}: {len(self.features)} features "
                f"but {len(self.coefficients)} coefficients"
            )

    def margin(self, columns: Mapping[str, str]) -> Column:
        """``sum(w_i * x_i) + b`` with features matched by name; null if any input is null."""
        total: Column = F.lit(float(self.intercept))
        for name, weight in zip(self.features, self.coefficients):
            if name not in columns:
                raise ValueError(f"model {self.name!r} v{self.version} needs unknown feature {name!r}")
            total = total + F.lit(float(weight)) * F.col(columns[name]).cast("double")
        return total


def prediction(margin: Column) -> Column:
    """Class 1 when the margin is above 0, else 0, as for NaN (null margin gives null)."""
    return F.when(margin.isNotNull(), ((margin > 0) & ~F.isnan(margin)).cast("int"))


def confidence(margin: Column) -> Column:
    """Probability of the predicted class: ``1 / (1 + exp(-|margin|))``, in [0.5, 1]."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(margin)))


def score_columns(model: LinearModel, columns: Mapping[str, str]) -> list[Column]:
    """margin, prediction and probability columns for ``model``."""
    m = model.margin(columns)
    return [m.alias("margin"), prediction(m).alias("prediction"), confidence(m).alias("probability")]


def check_features(model: LinearModel, allowed: Sequence[str] = FEATURE_NAMES) -> None:
    """Raise when a model lists a feature outside ``allowed``."""
    unknown = [f for f in model.features if f not in allowed]
    if unknown:
        raise ValueError(f"model {model.name!r} v{model.version} lists unknown features {unknown}")
