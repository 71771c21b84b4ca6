"""Every query with a DuckDB restatement returns the same rows as that statement."""

import pytest

from compare import diff, duck_rows
from conftest import data_dir
from larder import jobs
from larder.plans import reference_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_statement(spark, dataset, name):
    source = data_dir(dataset)
    cols, expected = duck_rows(source, reference_sql.statement(name))
    df = getattr(jobs, name)(spark, source)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
