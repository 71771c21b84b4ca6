"""Two-run refreshes give the tables of one full run."""

import datetime as dt

from compare import normalise
from conftest import data_dir
from larder import jobs


def test_sales_fact_after_two_runs_is_the_full_fact(spark):
    source = data_dir("sf0.001")
    full = jobs.fact_product_sales(spark, source).collect()
    got = jobs.fact_sales_incremental(spark, source, cut=dt.datetime(2023, 2, 1)).collect()
    assert full and normalise(got) == normalise(full)
