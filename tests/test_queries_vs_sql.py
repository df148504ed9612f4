"""Every query that has a plain SQL statement returns the same rows as that SQL in DuckDB.

The SQL is written in the simplest shape (join then pivot, full expansion,
self-joins), so it checks the rewritten DataFrame plans independently.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from ridelens import jobs
from ridelens.plans import plain_sql, statement_names

NAMES = statement_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_small_scale(spark, sf001, name):
    con = duck(sf001)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, sf001)), duck_rows(con, plain_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd, name):
    con = duck(odd)
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, odd)), duck_rows(con, plain_sql(name)))
