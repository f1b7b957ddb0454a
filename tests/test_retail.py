"""Retail jobs against their reference SQL, plus properties of the odd tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from quarry.plans import retail, retail_sql
from tests.conftest import assert_matches_sql, duckdb_frame

CASES = [
    ("receipt_lines_clean", retail.receipt_lines_clean, retail_sql.RECEIPT_LINES_CLEAN_SQL),
    ("store_period_kpis", retail.store_period_kpis, retail_sql.STORE_PERIOD_KPIS_SQL),
    ("article_pareto_share", retail.article_pareto_share, retail_sql.ARTICLE_PARETO_SHARE_SQL),
    ("receipt_outliers_iqr", retail.receipt_outliers_iqr, retail_sql.RECEIPT_OUTLIERS_IQR_SQL),
    ("store_top_articles", retail.store_top_articles, retail_sql.STORE_TOP_ARTICLES_SQL),
    ("article_catalog_clean", retail.article_catalog_clean, retail_sql.ARTICLE_CATALOG_CLEAN_SQL),
    ("article_copurchase_degrees", retail.article_copurchase_degrees, retail_sql.ARTICLE_COPURCHASE_DEGREES_SQL),
    ("store_days_upsert", retail.store_days_upsert, retail_sql.STORE_DAYS_UPSERT_SQL),
    ("store_day_features", retail.store_day_features, retail_sql.STORE_DAY_FEATURES_SQL),
    ("store_weekly_sales", retail.store_weekly_sales, retail_sql.STORE_WEEKLY_SALES_SQL),
    ("store_rolling_sales", retail.store_rolling_sales, retail_sql.STORE_ROLLING_SALES_SQL),
    ("store_type_crosstab", retail.store_type_crosstab, retail_sql.STORE_TYPE_CROSSTAB_SQL),
    ("store_monthly_pivot", retail.store_monthly_pivot, retail_sql.STORE_MONTHLY_PIVOT_SQL),
    ("retail_date_dimension", retail.retail_date_dimension, retail_sql.RETAIL_DATE_DIMENSION_SQL),
    ("store_naive_backtest", retail.store_naive_backtest, retail_sql.STORE_NAIVE_BACKTEST_SQL),
    ("session_lines_parse", retail.session_lines_parse, retail_sql.SESSION_LINES_PARSE_SQL),
    ("session_recommend_popular", retail.session_recommend_popular, retail_sql.SESSION_RECOMMEND_POPULAR_SQL),
    ("recommendation_metrics", retail.recommendation_metrics, retail_sql.RECOMMENDATION_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_sales_text_parsing(spark):
    # Made-up sales texts covering thousands groups, signs, padding and junk.
    rows = [(1, 1, 1, None, 1, 1, s, None) for s in
            ["1.234,50", "-3,10", " 7,00 ", "12", "", None, "1,2,3", "abc", "12.34"]]
    raw = spark.createDataFrame(
        [(i, *r[1:]) for i, r in enumerate(rows)],
        "txn_id long, line_no int, store_id long, day date, article_id long, qty int, sales string, "
        "booked_at timestamp_ntz")
    good, bad = retail.split_receipt_lines(raw)
    amounts = {r.txn_id: r.amount for r in good.collect()}
    assert amounts == {0: 1234.5, 1: -3.1, 2: 7.0, 3: 12.0}
    reasons = {r.txn_id: r.reason for r in bad.collect()}
    assert reasons == {4: "empty sales", 5: "null sales", 6: "unparseable sales",
                       7: "unparseable sales", 8: "unparseable sales"}


def test_rerun_for_one_day_replaces_only_that_day(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    full = retail.receipt_lines_clean_job(spark, sf001, out)
    before = {r.day: r.n for r in full.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    one_day = sorted(before)[3]
    again = retail.receipt_lines_clean_job(spark, sf001, out, days=[one_day])
    after = {r.day: r.n for r in again.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after == before


def test_copurchases_clean_the_lines_once(spark, tmp_path):
    # Made-up lines: a repeated line, an article on two lines, one bought alone, and missing receipt and article numbers.
    bought = [(1, 1, 10), (1, 1, 10), (1, 2, 20), (1, 3, 20), (1, 4, 30), (2, 1, 20), (2, 2, 10), (3, 1, 40),
              (4, 1, 10), (4, 2, None), (None, 1, 10), (None, 2, 30), (None, 3, 40)]
    spark.createDataFrame(
        [(t, n, 1, datetime.date(2024, 1, 1), a, 1, "1,00", datetime.datetime(2024, 1, 1)) for t, n, a in bought],
        "txn_id long, line_no int, store_id long, day date, article_id long, qty int, sales string, "
        "booked_at timestamp_ntz").write.parquet(f"{tmp_path}/receipt_lines.parquet")
    found = retail.article_copurchase_degrees(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [(10, 2, 4, False), (20, 2, 2, False), (30, 2, 2, False)]
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1


def test_pareto_keeps_first_item_reaching_the_cut(spark, sf001):
    rows = retail.article_pareto_share(spark, sf001).collect()
    by_grp: dict[str, list] = {}
    for r in rows:
        by_grp.setdefault(r.grp, []).append(r)
    for items in by_grp.values():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        assert all(r.cum_share < 0.8 for r in items[:-1])


def test_a_rerun_of_one_day_keeps_the_quarantine_of_the_others(spark, sf001, tmp_path):
    retail.receipt_lines_clean_job(spark, sf001, str(tmp_path))
    quarantine = lambda: sorted(map(str, spark.read.parquet(f"{tmp_path}/quarantine/receipt_lines").collect()))
    before = quarantine()
    day = spark.read.parquet(f"{sf001}/receipt_lines.parquet").where("sales is null").first().day
    retail.receipt_lines_clean_job(spark, sf001, str(tmp_path), [day])
    assert before and quarantine() == before


def test_unknown_competition_has_no_months(spark, sf001):
    unknown = {r.store_id for r in spark.read.parquet(f"{sf001}/stores.parquet").where("competition_open_year is null").collect()}
    months = {(r.store_id in unknown, r.competition_months is None) for r in retail.store_day_features(spark, sf001).collect()}
    assert months == {(True, True), (False, False)}


LINES = "txn_id long, line_no int, store_id long, day date, article_id long, qty int, sales string, booked_at timestamp_ntz"


def receipts_folder(spark, folder, sales: dict) -> str:
    """A table folder with made-up receipt lines: for each day its list of sales texts."""
    rows = [(10 * d.day + i, 1, 1, d, 1, 1, text, datetime.datetime(2021, 2, 1)) for d, texts in sales.items() for i, text in enumerate(texts)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{folder}/receipt_lines.parquet")
    return str(folder)


def test_days_that_turn_all_good_or_all_bad(spark, tmp_path):
    first, second, third = (datetime.date(2021, 1, d) for d in (1, 2, 3))
    tables, out = tmp_path / "tables", str(tmp_path / "out")

    def run(sales, days=None):
        clean = retail.receipt_lines_clean_job(spark, receipts_folder(spark, tables, sales), out, days)
        bad = spark.read.parquet(f"{out}/quarantine/receipt_lines")
        return sorted((r.day.day, r.amount) for r in clean.collect()), sorted((r.day.day, r.sales) for r in bad.collect())

    assert run({first: ["1,00"], second: ["2,00"]}) == ([(1, 1.0), (2, 2.0)], [])
    assert run({first: ["x"], second: ["9,00"]}, [first]) == ([(2, 2.0)], [(1, "x")])
    assert run({first: ["x"], second: ["y"], third: ["3,00"]}, [second, third]) == ([(3, 3.0)], [(1, "x"), (2, "y")])
    assert run({first: ["4,00"]}, [first]) == ([(1, 4.0), (3, 3.0)], [(2, "y")])
    assert run({first: ["x"]}) == ([], [(1, "x")])


def test_store_days_merge_in_any_split_and_once_each(spark, sf001, tmp_path):
    days = spark.read.parquet(f"{sf001}/store_days.parquet")
    parts = [days.where("store_id % 2 = 0 or sales > 5000"), days.where("not (store_id % 2 = 0 or sales > 5000)"), days.limit(0)]
    for batch_id, part in [(1, parts[0]), (1, parts[0]), (2, parts[1]), (1, parts[0]), (3, parts[2]), (2, parts[1])]:
        retail.merge_store_days(part, str(tmp_path / "days"), batch_id)
    merged = retail.current_store_days(spark, str(tmp_path / "days")).select(*retail.STORE_DAY_COLUMNS, "versions")
    assert_matches_sql(merged.select("store_id", "day", "sales", "customers", "open", "loaded_at", "versions"),
                       retail_sql.STORE_DAYS_UPSERT_SQL, sf001)


def test_signed_rank_by_hand(spark):
    d = [-151, -142, -125, -90, -88, -68, -49, 76, 81, 162]
    rows = [(1, float(x)) for x in d] + [(1, 0.0), (2, 0.0), (3, 1.0), (3, -1.0), (3, 2.0)]
    got = {r.k: r for r in retail.signed_rank_tests(spark.createDataFrame(rows, "k int, d double"), "k").collect()}
    assert (got[1].total, got[1].n, got[1].w, got[1].w_plus, got[1].w_minus) == (11, 10, 17, 17, 38)
    assert got[1].z == pytest.approx(-1.070259, abs=1e-6) and got[1].p == pytest.approx(0.284503, abs=1e-5)
    assert (got[2].total, got[2].n, got[2].w, got[2].z, got[2].p) == (1, 0, 0, None, None)
    assert (got[3].w_plus, got[3].w_minus) == (4.5, 1.5) and got[3].z == pytest.approx(-1.5 / (3.5 - 6 / 48) ** .5)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_weekday_intervals(spark, request, table):
    folder = request.getfixturevalue(table)
    values = duckdb_frame(f"""WITH {retail_sql.CLEAN_LINES_CTE} SELECT isodow(min(day)) - 1 AS weekday,
        CAST(sum(CAST(amount AS DECIMAL(24,6))) AS DOUBLE) AS value FROM clean GROUP BY txn_id""", folder)
    got = {r.weekday: r for r in retail.receipt_weekday_intervals(spark, folder).collect()}
    assert set(got) == set(values.weekday)
    for day, own in values.groupby("weekday").value:
        assert got[day].receipts == len(own) and got[day]["mean"] == pytest.approx(own.mean())
        if len(own) > 200:  # Student's t is close to 1.96 + 2.372 / df there
            assert got[day].upper - got[day]["mean"] == pytest.approx(
                (1.959964 + 2.372 / (len(own) - 1)) * own.std() / len(own) ** .5, rel=1e-4)


def test_promo_tests_on_the_whole_table(spark, sf01):
    rows = retail.store_promo_signed_rank(spark, sf01).collect()
    assert rows and all(r.w_plus + r.w_minus == r.n * (r.n + 1) / 2 and r.w == min(r.w_plus, r.w_minus) <= r.stores ** 2 for r in rows)
