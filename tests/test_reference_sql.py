"""Each query with reference SQL must return what that SQL returns on DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from settlewise.plans import jobs
from settlewise.plans.reference_sql import reference_sql

TABLES = ["landed_files", "card_feed", "bank_feed", "account_list", "settlement_docs", "account_versions",
          "version_log"]


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows(records):
    return Counter(tuple(normalise(v) for v in r) for r in records)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """A folder of landed tables, and DuckDB views over them. ``odd`` holds nulls and repeated keys."""
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, tables, name):
    root, duck = tables
    expected = duck.execute(reference_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, root).collect()
    assert len(got) == len(expected)
    assert rows(got) == rows(expected)
