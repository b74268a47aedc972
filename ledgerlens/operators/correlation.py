"""Pearson correlation matrix in long form.

All pairs are computed by one global aggregate (partial on every partition, one small merge), with
``regr_sxy / sqrt(regr_sxx * regr_syy)``: the regr_* family skips a row when either value is null,
which gives pairwise deletion, and a zero variance or fewer than two rows gives null instead of
raising a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_METRICS = [
    "order_count",
    "total_spent",
    "avg_order_value",
    "completed_orders",
    "days_since_registration",
]


def _pair_corr(x: str, y: str):
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))


def correlation_matrix(df: DataFrame, columns: list[str] = PROFILE_METRICS) -> DataFrame:
    """25 rows for 5 columns: (metric_x, metric_y, corr), symmetric, 1.0 on the diagonal where
    the column has at least two values and non-zero variance."""
    aggs = []
    names = {}
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            alias = f"c_{i}_{j}"
            names[(i, j)] = alias
            if i == j:
                # Defined exactly when the column varies (two or more values, not all equal).
                aggs.append(F.when(F.var_pop(F.col(x).cast("double")) > 0, F.lit(1.0)).alias(alias))
            else:
                aggs.append(_pair_corr(x, y).alias(alias))
    one_row = df.agg(*aggs)
    entries = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            value = F.col(names[(min(i, j), max(i, j))])
            entries.append(F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), value.alias("corr")))
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.metric_x", "e.metric_y", "e.corr")
