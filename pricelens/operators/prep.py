"""Fitted column transforms: statistics come from training rows, then apply to any rows.

Fitting is one aggregation (means, deviations) or one distributed ranking
(exact quantiles); the fitted values are a handful of numbers that travel as
literals in the plan, so applying a transform is a narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators import stats


@dataclass
class ColumnScaler:
    """(x − center) ÷ scale per column; a zero scale divides by 1."""

    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def column(self, c: str) -> Column:
        center = self.center.get(c)
        scale = self.scale.get(c)
        x = F.col(c).cast("double")
        if center is None or scale is None:
            return x.alias(c)
        return ((x - F.lit(center)) / F.lit(scale if scale != 0 else 1.0)).alias(c)

    def transform(self, df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*[self.column(c) if c in cols else F.col(c) for c in df.columns])


def fit_standard(train: DataFrame, cols: list[str]) -> ColumnScaler:
    """Mean and population standard deviation per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    return ColumnScaler(
        center={c: row[f"m_{c}"] for c in cols},
        scale={c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in cols},
    )


def fit_robust(train: DataFrame, cols: list[str]) -> ColumnScaler:
    """Median and interquartile range per column (exact, linear interpolation)."""
    q = stats.column_quantiles(train, cols, [0.25, 0.5, 0.75])
    center, scale = {}, {}
    for c in cols:
        if q[c] is None:
            continue
        q1, med, q3 = q[c]
        center[c] = med
        scale[c] = (q3 - q1) if q3 != q1 else 1.0
    return ColumnScaler(center=center, scale=scale)


def median_fill(df: DataFrame, col: str, median: float | None) -> Column:
    return F.col(col) if median is None else F.coalesce(F.col(col), F.lit(float(median)))
