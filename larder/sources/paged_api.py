"""A live paged API as a Spark data source: every task fetches its own share of the pages."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from larder.sources.pages import PAGE_SIZE

SCHEMA = "page_offset long, position int, record string"


def page_records(body: Any) -> list:
    """Records of a parsed response: the list itself, or that under ``data``, else under ``result``."""
    if isinstance(body, list):
        return body
    lists = [body.get(key) for key in ("data", "result")] if isinstance(body, dict) else []
    return next((rows for rows in lists if isinstance(rows, list)), [])


def read_api(spark: SparkSession, fetch: Callable[[int, int], str], tasks: int = 8, page_size: int = PAGE_SIZE) -> DataFrame:
    """All records of an id-sorted resource, fetched by ``tasks`` tasks in parallel.

    ``fetch(offset, limit)`` returns the text of one response; it runs on the executors, so
    it makes its own connection and raises if a request fails, which lets Spark try the task
    again. Task i of n fetches pages i, i + n, i + 2n, ... until one is empty; a resource
    has no records behind its first empty page. Columns: ``page_offset``, ``position`` in the
    page and ``record`` (JSON). Records may repeat if the resource changes meanwhile.
    """
    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(k) for k in range(tasks)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            offset = partition.value * page_size
            while rows := page_records(json.loads(fetch(offset, page_size))):
                for position, record in enumerate(rows):
                    yield offset, position, json.dumps(record, ensure_ascii=False, sort_keys=True)
                offset += tasks * page_size

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(PagedApi)
    return spark.read.format("paged_api").load()
