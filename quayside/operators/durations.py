"""Predict load durations from past runs, for poll scheduling and capacity planning."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import literal

FEATURE_COLUMNS = ("rows_staged", "total_rows")
LABEL_COLUMN = "duration_seconds"


@dataclass(frozen=True)
class DurationModel:
    """Linear model of load duration: a fixed overhead plus costs per staged row and table row."""

    fixed_seconds: float
    per_staged_row: float
    per_table_row: float

    @classmethod
    def fit(cls, loads: DataFrame) -> DurationModel | None:
        """Fit by least squares, computing the means and covariances in a single pass.

        Returns None if there are no loads.
        """
        moments = loads.agg(
            F.avg(LABEL_COLUMN).alias("mean_duration"),
            F.array(*map(F.avg, FEATURE_COLUMNS)).alias("means"),
            F.array(*map(F.stddev_pop, FEATURE_COLUMNS)).alias("deviations"),
            F.covar_pop(*FEATURE_COLUMNS).alias("between_inputs"),
            F.array(
                *(F.covar_pop(name, LABEL_COLUMN) for name in FEATURE_COLUMNS)
            ).alias("with_duration"),
        ).first()
        if moments.mean_duration is None:
            return None
        # Standardize the features so the pseudo-inverse handles constant or collinear ones.
        scale = np.array([stddev or 1.0 for stddev in moments.deviations])
        correlation = moments.between_inputs / scale.prod()
        inverse = np.linalg.pinv([[1.0, correlation], [correlation, 1.0]], rcond=1e-12)
        coefficients = inverse @ (moments.with_duration / scale) / scale
        return cls(
            float(moments.mean_duration - coefficients @ moments.means),
            *map(float, coefficients),
        )

    def predict(self) -> Column:
        """Return the predicted duration in seconds from ``rows_staged`` and ``total_rows``."""
        staging_seconds = self.per_staged_row * F.col("rows_staged")
        return (
            self.fixed_seconds
            + staging_seconds
            + self.per_table_row * F.col("total_rows")
        )


def predict_durations(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on successful runs that started before ``training_cutoff`` and predict the rest."""
    loads = runs.filter("status = 'success'").dropna(
        subset=[*FEATURE_COLUMNS, LABEL_COLUMN]
    )
    is_training = F.expr(f"started_at < {literal(training_cutoff)}")
    model = DurationModel.fit(loads.filter(is_training))
    prediction = model.predict() if model else F.lit(None).cast("double")
    return loads.filter(~is_training).select(
        "upload_id",
        *FEATURE_COLUMNS,
        LABEL_COLUMN,
        prediction.alias("predicted_seconds"),
    )
