"""Merging keyed rows: last write wins, upsert, and stable surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def last_write_wins(df: DataFrame, key: str | Sequence[str],
                    order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending comparisons given as columns).

    ``order`` must make the choice total within a key (carry positions for
    rows from arrays); rows equal in every ordering column must be copies.
    Planned as a shuffle on the key with a per-group limit.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite existing ones, delete nothing.

    ``batch`` must hold one row per key. Rows of ``target`` whose key the
    batch lacks are kept as they are.
    """
    keys = _cols(key)
    kept = target.join(batch.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def upsert_newer(target: DataFrame, batch: DataFrame, key: str | Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert where a stored row is replaced only by a batch row that is greater
    in ``order`` (compared lexicographically); older or equal arrivals change nothing."""
    keys = _cols(key)
    both = (target.withColumn("_side", F.lit(0))
            .unionByName(batch.select(*target.columns).withColumn("_side", F.lit(1))))
    ordering = [F.col(c).desc_nulls_last() for c in order] + [F.col("_side").asc()]
    return last_write_wins(both, keys, ordering).select(*target.columns)


def changed_rows(current: DataFrame, fresh: DataFrame, key: str | Sequence[str],
                 ignore: Sequence[str] = ()) -> DataFrame:
    """Rows of ``fresh`` whose key ``current`` lacks, or whose other columns differ there.

    The column ``_new`` tells which of both. Columns in ``ignore`` may differ. Keys are
    unique in either table and never null.
    """
    keys = _cols(key)
    compared = F.struct(*[F.col(c) for c in fresh.columns if c not in keys and c not in ignore], F.lit(True))
    old = current.select(*keys, compared.alias("_old"))
    return (fresh.join(old, keys, "left").where(~F.col("_old").eqNullSafe(compared))
            .withColumn("_new", F.col("_old").isNull()).select(*fresh.columns, "_new"))


def hash_ids(df: DataFrame, key: str | Sequence[str], name: str = "id") -> DataFrame:
    """Surrogate id as a 64-bit hash of the business key.

    Needs no state and no shuffle, and is the same in every run and after any
    attribute change. Use ``check_unique`` on the id column to guard against
    collisions, or ``assign_ids`` to keep stored ids.
    """
    return df.withColumn(name, F.xxhash64(*_cols(key)))


def assign_ids(batch: DataFrame, key: str, existing: DataFrame | None,
               name: str = "id") -> DataFrame:
    """Keep the stored id of every known key; number new keys after the greatest id.

    ``existing`` holds ``(key, id)`` of the stored dimension. New keys are
    range-partitioned by key, materialised, and numbered by partition offsets
    (one small row per partition reaches the driver), so the numbering is
    dense, deterministic for a given input, and never global-sorted in one task.
    """
    if existing is None:
        known = None
        start = 0
    else:
        known = existing.select(key, name)
        start = known.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
    new_keys = batch.select(key).distinct()
    if known is not None:
        new_keys = new_keys.join(known.select(key), key, "left_anti")
    new_ids = dense_numbering(new_keys, key, start, name)
    ids = new_ids if known is None else known.unionByName(new_ids)
    return batch.join(ids, key, "left")


def dense_numbering(keys: DataFrame, key: str, start: int, name: str = "id") -> DataFrame:
    """Number distinct ``keys`` as start+1, start+2, ... in key order without a global sort task."""
    spark = keys.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (keys.repartitionByRange(parts, key)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").count().collect()
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["count"]
    if not offsets:
        return ranged.select(key, F.lit(None).cast("long").alias(name)).limit(0)
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(key)
    return (ranged.join(F.broadcast(offset_df), "_part")
            .select(key, (F.col("_offset") + F.row_number().over(w)).alias(name)))
