"""Monthly backtests of the linear model from running sums of moments.

A ridge fit needs only sums of products of its inputs and label.  One scan adds
them up per month; their running sums over the months then hold what a fit on all
earlier hours needs, so no month is fitted from the rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.features import finite
from hazeline.operators.models import RIDGE_REG, error_metrics, rmse
from hazeline.schemas import FEATURE_COLUMNS

#: Fewest rows that a month's model is fitted on.
LEAST_ROWS = 100


@dataclass
class Moments:
    """Sums of products of (1, inputs, label) over some rows."""

    sums: np.ndarray

    @property
    def rows(self) -> int:
        return round(self.sums[0, 0])

    def ridge(self, reg_param: float = RIDGE_REG) -> tuple[float, np.ndarray]:
        """Intercept and coefficients of the ridge model; a constant input gets 0."""
        scaled = self.sums / self.sums[0, 0]
        mean, spread = scaled[0, 1:], scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])
        variance = np.diag(spread)
        # Rounding leaves constant columns a trace of variance.
        varies = variance > 1e-12 * np.diag(scaled)[1:]
        live = np.flatnonzero(varies[:-1])
        coefficients = np.zeros(len(mean) - 1)
        if varies[-1] and len(live):
            penalty = np.diag(variance[live]) * reg_param / np.sqrt(variance[-1])
            coefficients[live] = np.linalg.solve(spread[np.ix_(live, live)] + penalty, spread[live, -1])
        return float(mean[-1] - mean[:-1] @ coefficients), coefficients


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One matrix for each month that a task sees, as a flat list."""
    months: dict[date, np.ndarray] = {}
    for batch in batches:
        month = batch.column(0).to_numpy(zero_copy_only=False)
        rows = np.column_stack([np.ones(len(month)), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])])
        for value in np.unique(month):
            part = rows[month == value]
            key = value.astype("datetime64[D]").item()
            months[key] = months.get(key, 0) + part.T @ part
    if months:
        yield pa.RecordBatch.from_pydict({"month": pa.array(list(months), pa.date32()), "products": [m.ravel().tolist() for m in months.values()]})


def monthly_moments(rows: DataFrame, month: str, columns=FEATURE_COLUMNS) -> dict[date, Moments]:
    """Moments for each value of a date column; they reach the driver as one small matrix a month."""
    inputs = rows.select(month, *[F.col(c).cast("double") for c in columns], "pm25")
    products = inputs.mapInArrow(_sum_products, "month date, products array<double>")
    summed = products.select("month", F.posexplode("products").alias("at", "product")).groupBy("month", "at").agg(F.sum("product").alias("product"))
    size = len(columns) + 2
    found: dict[date, np.ndarray] = {}
    for row in summed.collect():
        found.setdefault(row["month"], np.zeros(size * size))[row["at"]] = row["product"]
    return {month: Moments(sums.reshape(size, size)) for month, sums in sorted(found.items())}


def monthly_backtest(features: DataFrame, least_rows: int = LEAST_ROWS, reg_param: float = RIDGE_REG) -> DataFrame:
    """Error of the linear model on each month when it is fitted on all earlier hours.

    Rows with a label or input that is not finite take no part.  A month with
    fewer than ``least_rows`` rows before it gets no row.  ``naive_rmse`` is the
    error of taking the previous hourly mean as the prediction.  ``features`` is
    scanned twice: once for the moments, once to score.
    """
    spark = features.sparkSession
    rows = features.where(finite("pm25", *FEATURE_COLUMNS)).withColumn("tested", F.trunc("datetime", "month"))
    models, before = [], None
    for month, moments in monthly_moments(rows, "tested").items():
        if before and before.rows >= least_rows:
            intercept, coefficients = before.ridge(reg_param)
            models.append((month, before.rows, intercept, coefficients.tolist()))
        before = Moments(before.sums + moments.sums) if before else moments
    fitted = spark.createDataFrame(models, "tested date, train_rows long, intercept double, coefficients array<double>")
    prediction = F.col("intercept")
    for k, name in enumerate(FEATURE_COLUMNS):
        prediction = prediction + F.col("coefficients")[k] * F.col(name)
    # One row a month.
    scored = rows.join(F.broadcast(fitted), "tested").select("tested", "train_rows", "pm25", "lag_1", prediction.alias("prediction"))
    return (scored.groupBy(F.col("tested").alias("month"), "train_rows")
            .agg(F.count("*").alias("test_rows"), *error_metrics("pm25", "prediction"), rmse("pm25", "lag_1").alias("naive_rmse")))
