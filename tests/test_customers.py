"""Monthly statistics against SQL, and by hand where little is known."""

from __future__ import annotations

import os

import pytest

from quarry.plans import customers, customers_sql
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(customers.customer_month_statistics(spark, tables), customers_sql.CUSTOMER_MONTH_STATISTICS_SQL, tables)


def test_few_and_negative_totals(spark):
    orders = spark.createDataFrame(
        [(1, "2020-01-05", 10.0), (1, "2020-01-20", 5.0), (1, "2020-03-01", 45.0), (2, "2020-02-01", 8.0), (2, "2020-03-01", 8.0),
         (3, "2020-01-01", -20.0), (3, "2020-02-01", 20.0), (3, "2020-04-30", float("nan")), (9, "2020-05-01", 1.0), (1, None, 7.0)],
        "o_custkey long, o_orderdate string, o_totalprice double").selectExpr(
        "o_custkey", "cast(o_orderdate as date) o_orderdate", "o_totalprice")
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "c_custkey long")
    got = {r.c_custkey: r for r in customers.month_statistics(known, orders).collect()}
    assert (got[1].n, got[1].share, got[1].mean, got[1].median, got[1].q1) == (2, 0.4, 30.0, 30.0, 22.5)
    assert set(got[2][1:]) == set(got[4][1:]) == {customers.UNKNOWN}
    assert got[3].n == 2 and got[3].log_mean == customers.UNKNOWN and got[3].min == -20.0
