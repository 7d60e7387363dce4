"""Approximate aggregates for quick looks at very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INCOME_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct(df: DataFrame, column: str = "id", lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-null values of ``column``.

    With ``2**lg_k`` buckets the relative standard error is about
    ``1.04 / sqrt(2**lg_k)``: 0.4% at the default, so a 2% bound holds at
    five standard errors.  Sketches merge map-side, so a hot value costs
    nothing extra, and the sketch is a single binary buffer.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double").alias("distinct_customers"))


def approx_quantiles(
    df: DataFrame, column: str = "income", probabilities=INCOME_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """One row per probability with an approximate quantile of ``column``.

    Null and NaN values are left out.  The rank error is at most
    ``n / accuracy``.
    """
    values = df.filter(F.col(column).isNotNull() & ~F.isnan(column))
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "probability"), "q"
    ).select("probability", F.col("q")[F.col("i")].cast("double").alias(column))
