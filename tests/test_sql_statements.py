"""Every query that has a SQL statement beside its code must return what the statement returns.

The statement runs in DuckDB over the same Parquet files, registered as views
under their table names; the job runs in Spark.  Rows are compared as
multisets, floating values with a small tolerance.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from costscope import jobs, sqlchecks
from costscope.schemas import TABLES
from tests.compare import diff_rows

STATEMENTS = sqlchecks.statements()

# Queries whose answer on the bundled tables is legitimately empty: every CPU
# series there belongs to a listed VM.  Their logic is covered by the
# hand-built cases in test_fleet.py.
MAY_BE_EMPTY = {"orphan_cpu_series"}


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf001, name):
    job = getattr(jobs, name)
    df = job(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(sf001, STATEMENTS[name])
    assert want or name in MAY_BE_EMPTY, f"{name}: the statement returns no rows on this data"
    problems = diff_rows(got, want)
    assert not problems, f"{name}: " + "; ".join(problems)
