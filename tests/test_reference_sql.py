"""Every job with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from rentlane.plans import jobs
from rentlane.plans.sql import available, reference_sql

from .conftest import data_dir
from .oracle import diff, duck_connection, duck_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    job = jobs.JOBS[name]
    con = duck_connection(folder)
    sql = reference_sql(name)
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = duck_rows(con, sql)
    got = spark_rows(job(spark, folder).select(*columns))
    assert got == expected, diff(got, expected)
