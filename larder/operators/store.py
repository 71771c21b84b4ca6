"""A folder of Parquet tables whose files never change once they are written.

Each write goes to a new folder; a small pointer, written after the data, names
the folders that make up the table now. A reader therefore sees either the old
or the new state, never a half-written one, and a table can be rebuilt from its
own rows without overwriting the files it is reading. Superseded folders are
left in place. There are three kinds of tables:

* ``write`` replaces a whole table;
* ``upsert`` adds a batch to a keyed table. It writes the batch's rows alone;
  readers take the newest row of each key. Batches of like size are merged now
  and then, so that a row is rewritten a few times only, however many follow;
* ``write_months`` replaces some months of a table and leaves the files of others.
"""

from __future__ import annotations

import json
import os
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.merge import last_write_wins

BATCHES_TO_MERGE = 8
_BATCH = "_batch"  # number of the batch that wrote a row


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, str | None] = {}
        self.lock = threading.RLock()  # for tables that several loads change at the same time

    def _pointer(self, name: str) -> str:
        return f"{self.root}/_current/{name}"

    def _local(self) -> str | None:
        """The root as a local path when Spark, too, keeps it on the local file system, else None."""
        if self.root.startswith("file:"):
            return self.root[len("file:"):]
        default = self.spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        return self.root if "://" not in self.root and default.startswith("file:") else None

    def current(self, name: str) -> str | None:
        """What makes up ``name`` now (a path, or a description of several), or None if never written.

        Only a pointer that isn't there means that; any other failure to read it is
        raised, for an upsert into an empty table would lose the stored rows.
        """
        if name not in self._current:
            local = self._local()
            if local is not None:
                pointer = os.path.join(local, "_current", f"{name}.json")
                path = json.load(open(pointer))["path"] if os.path.exists(pointer) else None
            else:
                path = self._newest_pointer(name)[1]
            self._current[name] = path
        return self._current[name]

    def _newest_pointer(self, name: str) -> tuple[int, str | None]:
        try:
            pointers = self.spark.read.schema("n long, path string").json(self._pointer(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return 0, None
            raise
        row = pointers.orderBy(F.desc("n")).first()
        return (row["n"], row["path"]) if row else (0, None)

    def _write_pointer(self, name: str, path: str) -> None:
        """Make ``path`` current: a rename on local disk, elsewhere one more pointer with a greater
        number, so that a crash leaves the earlier one in force."""
        local = self._local()
        if local is not None:
            folder = os.path.join(local, "_current")
            os.makedirs(folder, exist_ok=True)
            tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
            with open(tmp, "w") as fh:
                json.dump({"path": path}, fh)
            os.replace(tmp, os.path.join(folder, f"{name}.json"))
        else:
            n = self._newest_pointer(name)[0] + 1
            self.spark.createDataFrame([(n, path)], "n long, path string").coalesce(1).write.mode(
                "append").json(self._pointer(name))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The table as it is now; an empty one of ``schema`` when never written."""
        state = self.current(name)
        if state is None and schema is None:
            raise KeyError(f"table {name} has not been written")
        return self.read_state(state, schema)

    def read_state(self, state: str | None, schema: T.StructType | str | None = None) -> DataFrame:
        """A table as it was when ``current`` returned ``state``."""
        if state is None:
            return self.spark.createDataFrame([], schema)
        about = json.loads(state) if state.startswith("{") else {"paths": [state]}
        if "key" in about:
            whole = schema if isinstance(schema, T.StructType | None) else T.StructType.fromDDL(schema)
            reader = self.spark.read.schema(T.StructType([*whole.fields, T.StructField(_BATCH, T.IntegerType())])) if whole else self.spark.read
            rows = reader.parquet(*[path for _, path in about["batches"]])
            return self._newest(rows, about).drop(_BATCH) if len(about["batches"]) > 1 else rows.drop(_BATCH)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(about.get("paths") or about["months"].values()))

    def read_keys(self, name: str, schema: T.StructType) -> DataFrame:
        """The keys of a table that ``upsert`` writes; a key that several batches wrote may come more than once."""
        state = self.current(name)
        if state is None:
            return self.read(name, schema)
        about = json.loads(state)
        return self.spark.read.schema(schema).parquet(*[path for _, path in about["batches"]]).select(*about["key"])

    def files(self, name: str) -> DataFrame:
        """Path, size and time of every file that holds rows of ``name`` now."""
        state = self.current(name) or ""
        about = json.loads(state) if state.startswith("{") else {"paths": [state] if state else []}
        paths = about.get("paths") or [p for _, p in about.get("batches", [])] or [*about.get("months", {}).values()]
        if not paths:
            return self.spark.createDataFrame([], "file_path string, file_size long, file_modification_time timestamp")
        return self.spark.read.parquet(*paths).select("_metadata.file_path", "_metadata.file_size",
                                                      "_metadata.file_modification_time").distinct()

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current snapshot of ``name``; returns its path."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._set(name, path)
        return path

    @staticmethod
    def _newest(rows: DataFrame, about: dict) -> DataFrame:
        """One row of each key: the greatest by the table's order, else that of the latest batch."""
        order = [F.col(c).desc_nulls_last() for c in about["order"]]
        return last_write_wins(rows, about["key"], [*order, F.col(_BATCH).asc() if order else F.col(_BATCH).desc()])

    def upsert(self, name: str, batch: DataFrame, key: str | list[str], order: list[str] | None = None) -> int:
        """Insert new keys of ``batch`` (one row per key), overwrite existing ones, delete nothing.

        With ``order``, a stored row gives way only to one that is greater in these columns, so
        late older rows change nothing. Returns the number of rows written. An empty batch, and
        a batch written again, leave the table's rows as they are.
        """
        state = self.current(name)
        about = json.loads(state) if state else {"key": [key] if isinstance(key, str) else key, "order": order or [],
                                                  "next": 0, "batches": []}
        written = Observation()
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        (batch.withColumn(_BATCH, F.lit(about["next"])).observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").parquet(path))
        rows = written.get["rows"]
        if not rows and state:
            return 0
        about["next"] += 1
        about["batches"].append([0, path])
        self._merge_batches(name, about)
        self._set(name, json.dumps(about))
        return rows

    def _merge_batches(self, name: str, about: dict) -> None:
        """Merge the last batches while there are ``BATCHES_TO_MERGE`` of one level; they make one of the next."""
        batches = about["batches"]
        while len(last := batches[-BATCHES_TO_MERGE:]) == BATCHES_TO_MERGE and last[0][0] == last[-1][0]:
            path = f"{self.root}/{name}/{uuid.uuid4().hex}"
            self._newest(self.spark.read.parquet(*[p for _, p in last]), about).write.mode("errorifexists").parquet(path)
            batches[-BATCHES_TO_MERGE:] = [[last[0][0] + 1, path]]

    def write_months(self, name: str, rows: DataFrame, month: Column) -> list[str]:
        """Replace the months that occur in ``rows``, which hold all their rows. Returns them."""
        state = self.current(name)
        months = json.loads(state)["months"] if state else {}
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.withColumn("_month", month.cast("string")).write.mode("errorifexists").partitionBy("_month").parquet(path)
        new = sorted(r["_month"] for r in self.spark.read.parquet(path).select("_month").distinct().collect()) \
            if not rows.isEmpty() else []
        if new:
            self._set(name, json.dumps({"months": months | {str(m): f"{path}/_month={m}" for m in new}}, sort_keys=True))
        return [str(m) for m in new]

    def _set(self, name: str, state: str) -> None:
        self._write_pointer(name, state)
        self._current[name] = state

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once, as no table, and return it read back, so later steps see fixed rows."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
