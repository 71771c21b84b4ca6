"""Paging: live requests through a given function, and stored responses; all records are made up."""

import datetime as dt
import json

import pytest

from larder import schemas
from larder.sources.pages import read_paged
from larder.sources.paged_api import read_api


@pytest.mark.parametrize("size", [0, 49, 50, 51, 430])
def test_live_pages(spark, size):
    records = [{"_id": f"c{k:04d}", "name": f"имя {k}"} for k in range(size)]

    def fetch(offset: int, limit: int) -> str:
        page = records[offset:offset + limit]
        return json.dumps([page, {"data": page, "count": len(page)}, {"result": page}][offset // limit % 3])

    got = read_api(spark, fetch, tasks=3).orderBy("page_offset", "position").collect()
    assert [json.loads(r["record"]) for r in got] == records
    assert [r["page_offset"] + r["position"] for r in got] == list(range(size))


def test_a_failed_request_is_an_error(spark):
    def fetch(offset: int, limit: int) -> str:
        raise ConnectionError("no answer")

    with pytest.raises(Exception, match="no answer"):
        read_api(spark, fetch, tasks=1).count()


@pytest.mark.parametrize("offsets, wanted", [([0, 50, 150], [0, 50]), ([50, 100], []), ([0, 25, 50, 100], [0, 50, 100]), ([], [])])
def test_stored_pages_end_at_the_first_gap(spark, offsets, wanted):
    t = dt.datetime(2023, 1, 1)
    page = lambda k, offset, body, status=200: (k, "couriers", None, None, None, offset, 50, t + dt.timedelta(hours=k), status, json.dumps(body))
    rows = [page(k, offset, {"data": [{"_id": f"c{offset}"}, {"name": "no id"}]}) for k, offset in enumerate(offsets)]
    rows += [page(20, 0, [{"_id": "newest"}]) if offsets[:1] == [0] else page(20, 0, []), page(30, 150, []), page(31, 100, "cut", 503)]
    got = sorted(map(tuple, read_paged(spark.createDataFrame(rows, schemas.API_PAGES)).collect()), key=lambda r: r[0])
    assert got == [row for o in wanted for row in ([(0, "newest", None)] if o == 0 else [(o, f"c{o}", None), (o + 1, None, "no id")])]
