"""Ordinary least squares from one pass of mergeable aggregates.

The normal equations need only means, variances and covariances, which Spark
computes with numerically stable partial aggregates. Only the small k x k system
is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def least_squares(df: DataFrame, y: str, xs: Sequence[str]) -> dict:
    """Fit ``y = b0 + sum(b_i * x_i)`` over rows where all values are present.

    Returns ``{"intercept", "coefficients", "rows", "r2"}``.
    """
    names = [y, *xs]
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}"))
    row = df.select(*names).dropna().agg(*aggs).first()
    n = int(row["n"])
    k = len(xs)
    if n == 0:
        return {"intercept": None, "coefficients": [None] * k, "rows": 0, "r2": None}
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    means = np.array([row[f"m_{i}"] for i in range(k + 1)])
    sxx = cov[1:, 1:]
    sxy = cov[1:, 0]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = means[0] - float(beta @ means[1:])
    syy = cov[0, 0]
    r2 = None if syy == 0 else float(1 - (syy - beta @ sxy) / syy)
    return {"intercept": float(intercept), "coefficients": [float(b) for b in beta], "rows": n, "r2": r2}


def fit_as_frame(spark: SparkSession, fit: dict, coefficient_names: Sequence[str]) -> DataFrame:
    """A fit from :func:`least_squares` as a one-row DataFrame."""
    schema = StructType(
        [StructField("intercept", DoubleType())]
        + [StructField(c, DoubleType()) for c in coefficient_names]
        + [StructField("rows_used", LongType()), StructField("r2", DoubleType())]
    )
    values = (fit["intercept"], *fit["coefficients"], fit["rows"], fit["r2"])
    return spark.createDataFrame([values], schema)


def two_feature_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Least squares ``y = intercept + b1*x1 + b2*x2`` as a one-row DataFrame, solved in closed form.

    The 2 x 2 normal equations are solved with Cramer's rule inside the
    aggregate's projection, so the fit stays a lazy Spark plan. Returns
    ``intercept, b1, b2, rows_used, r2`` (nulls when the system is singular).
    """
    stats = df.select(y, x1, x2).dropna().agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"), F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.when(det != 0, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(det != 0, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    solved = stats.select("*", b1.alias("b1"), b2.alias("b2"))
    explained = F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y")
    return solved.select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        "b1", "b2",
        F.col("n").alias("rows_used"),
        F.when(F.col("syy") != 0, 1 - (F.col("syy") - explained) / F.col("syy")).alias("r2"),
    )
