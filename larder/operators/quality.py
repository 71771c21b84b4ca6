"""Row checks with explicit reasons, and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose violation condition holds, else null.

    A condition that evaluates to null counts as passing.
    """
    expr = None
    for name, violated in rules:
        cond = F.coalesce(violated, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def count_by_reason(rejects: DataFrame, reasons: Sequence[str], name: str = "orders") -> DataFrame:
    """Rows per reason with every reason present (0 when none)."""
    spark = rejects.sparkSession
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, _ord int")
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias(name))
    return (F.broadcast(all_reasons).join(counts, "reason", "left")
            .select("reason", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name), "_ord")
            .orderBy("_ord").drop("_ord"))


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, key: str | Sequence[str], table: str = "table") -> None:
    """Raise when a key occurs twice (an aggregate; only the verdict reaches the driver)."""
    dup = duplicate_keys(df, key).limit(1).collect()
    if dup:
        raise ValueError(f"{table}: key {key} is not unique, e.g. {dup[0].asDict()}")
