"""Distributed ranking without a single-partition window.

A window ordered over a whole table runs in one task. Here the distinct
values are first counted (a partial aggregate), split into value ranges at
approximate quantiles, and ranked per range; each range adds the number of
rows in the ranges above it. Ties share a rank and leave gaps, like SQL RANK().
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, rank_col: str = "rank", ranges: int = 64) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` is strictly larger.

    Only ``ranges - 1`` quantile boundaries reach the driver. NULL values rank
    after every non-NULL value. The input is read three times (quantiles,
    counts, final join), so it is checkpointed once first.
    """
    from careops.session import materialize

    df = materialize(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    qs = [i / ranges for i in range(1, ranges)]
    row = counts.select(F.percentile_approx(value, qs, 1000).alias("b")).first()
    bounds = sorted({b for b in (row["b"] or []) if b is not None}, reverse=True)
    # Range index: 0 holds the largest values.
    part = F.lit(0)
    for b in bounds:
        part = part + F.when(F.col(value) < F.lit(b), 1).otherwise(0)
    part = F.when(F.col(value).isNull(), len(bounds) + 1).otherwise(part)
    counts = counts.withColumn("_r", part.cast("int"))
    totals = counts.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    above = (totals.withColumn(
        "_off", F.coalesce(F.sum("_rn").over(Window.orderBy("_r").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_r", "_off"))
    within = Window.partitionBy("_r").orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (counts.join(F.broadcast(above), "_r")
              .withColumn(rank_col, (F.col("_off") + F.coalesce(F.sum("_n").over(within), F.lit(0))
                                     + 1).cast("int"))
              .select(value, rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked[value])).drop(ranked[value])
