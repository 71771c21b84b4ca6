"""The seven raw feeds, read with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table as Parquet, with its declared schema (columns pruned lazily)."""
    return spark.read.schema(schemas.RAW[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """The raw feeds as DataFrames, opened on first use.

    ``before(moment)`` gives the feeds as a loader saw them at ``moment``:
    rows stamped strictly earlier (``update_ts`` for documents, ``event_ts``
    for events, ``fetched_at`` for API responses); the loyalty tables stay
    whole. The cut is a filter pushed into each scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, before: dt.datetime | None = None,
                 tables: dict[str, DataFrame] | None = None):
        # JSON objects with repeated keys are valid: the last value wins.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.spark = spark
        self.source_dir = source_dir
        self.moment = before
        self._tables = dict(tables or {})

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Feeds":
        return cls(spark, source_dir)

    @classmethod
    def of(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Feeds":
        """Feeds from DataFrames already at hand (tests, streams)."""
        return cls(spark, "", tables=tables)

    def before(self, moment: dt.datetime) -> "Feeds":
        return Feeds(self.spark, self.source_dir, moment, self._tables if not self.source_dir else None)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        df = self._tables[name]
        stamp = schemas.RAW_STAMP.get(name)
        if self.moment is not None and stamp is not None:
            df = df.where(F.col(stamp) < F.lit(self.moment).cast("timestamp_ntz"))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return self.table(name)
        raise AttributeError(name)
