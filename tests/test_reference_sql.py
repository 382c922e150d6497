"""Every report with reference SQL equals that SQL, on clean and on odd data."""

from __future__ import annotations

import duckdb
import pytest

from hazeline.plans import queries as Q
from hazeline.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

RAW_TABLES = ("readings", "envelopes", "poll_pages", "fetch_requests", "poll_cursors")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, root, data, name):
    folder = f"{root}/{data}"
    got = getattr(Q, name)(spark, folder).collect()
    assert_same_rows(got, duck_rows(folder, REFERENCE_SQL[name]))
