"""Retail jobs: till receipts, store days, the article catalogue and web sessions.

Money is summed as ``decimal`` so totals do not depend on the order in which
partitions are combined, and converted to ``double`` at the end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import normal_two_sided_p, t_quantile
from quarry.operators.dedupe import latest_per_key
from quarry.operators.ranking import quantile_columns, value_counts_with_rank
from quarry.session import output_dir
from quarry.sources.sinks import read_if_present, write_days, write_parquet, write_quarantine, write_quarantine_days
from quarry.sources.tables import read_schema, read_table

MONEY = "decimal(24,6)"
# A sales text after trimming: optional minus, digits with optional '.'
# thousands groups, optional ',' decimal part; e.g. "1.234,50" or "-3,10".
SALES_PATTERN = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$"
WS_TRIM = r"^\s+|\s+$"


def trim_ws(col) -> F.Column:
    """Removes leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, WS_TRIM, "")


def money_sum(col) -> F.Column:
    return F.sum(F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY))


# --------------------------------------------------------------------------- receipts

def split_receipt_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parses the decimal-comma ``sales`` text; returns (good lines, bad lines with reason).

    Copies of a bad line are removed here; those of a good line go when lines are resolved by key.
    """
    text = trim_ws(F.col("sales"))
    reason = (F.when(F.col("sales").isNull(), F.lit("null sales"))
              .when(text == "", F.lit("empty sales"))
              .when(~text.rlike(SALES_PATTERN), F.lit("unparseable sales")))
    parsed = raw.withColumn("reason", reason)
    amount = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".").cast("double")
    good = parsed.filter(F.col("reason").isNull()).withColumn("amount", amount).drop("reason", "sales")
    bad = parsed.filter(F.col("reason").isNotNull()).distinct()
    return good, bad


def clean_receipt_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (txn_id, line_no): a twice-exported receipt counts once, a
    re-booked line keeps its latest booking (then the larger amount)."""
    good, bad = split_receipt_lines(raw)
    clean = latest_per_key(good, ["txn_id", "line_no"], ["booked_at", "amount"])
    cols = ["txn_id", "line_no", "store_id", "day", "article_id", "qty", "amount", "booked_at"]
    return clean.select(*[c for c in cols if c in clean.columns]), bad


def receipt_lines_clean_job(spark: SparkSession, tables_dir: str, out_dir: str,
                            days: list | None = None) -> DataFrame:
    """Reads raw lines, writes clean lines partitioned by day and a quarantine table.

    With ``days`` only those days are processed and only their partitions of
    both tables are replaced; other days stay as they were.
    """
    raw = read_table(spark, tables_dir, "receipt_lines")
    if days:
        raw = raw.filter(F.col("day").isin(days))
    clean, bad = clean_receipt_lines(raw)
    write_quarantine_days(bad, os.path.join(out_dir, "quarantine", "receipt_lines"), days)
    written = write_days(clean, os.path.join(out_dir, "receipt_lines_clean"), days)
    return written.select("txn_id", "line_no", "store_id", "day", "article_id", "qty", "amount", "booked_at")


def receipt_lines_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean receipt lines (whole job, written to a fresh output folder)."""
    return receipt_lines_clean_job(spark, tables_dir, output_dir(spark, "receipt_lines_clean"))


LINE_KEYS = ["txn_id", "line_no", "booked_at", "sales"]


def clean_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean lines computed in the plan (no write), for downstream queries.

    With ``columns`` only those columns (besides the keys the cleaning
    needs) are read; copies of a line agree on every column, so removing
    them on fewer columns keeps the same lines and lets the scan skip the
    rest.
    """
    raw = read_table(spark, tables_dir, "receipt_lines")
    if columns:
        raw = raw.select(*LINE_KEYS, *[c for c in columns if c not in LINE_KEYS])
    return clean_receipt_lines(raw)[0]


def receipt_values(lines: DataFrame) -> DataFrame:
    """One row per receipt: store, day and value (sum of line amounts, exact)."""
    return (lines.groupBy("txn_id", "store_id", "day")
            .agg(money_sum("amount").alias("_value"))
            .withColumn("value", F.col("_value").cast("double")).drop("_value"))


def store_period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and calendar month: receipts, mean receipt, receipts and sales per trading day."""
    receipts = receipt_values(clean_lines(spark, tables_dir, ["store_id", "day"]))
    out = (receipts.withColumn("month", F.trunc("day", "month"))
           .groupBy("store_id", "month")
           .agg(F.count(F.lit(1)).alias("receipts"),
                F.sum(F.col("value").cast(MONEY)).alias("_sales"),
                F.count_distinct("day").alias("trading_days")))
    sales = F.col("_sales").cast("double")
    return out.select(
        "store_id", "month", "receipts", sales.alias("sales"),
        (sales / F.col("receipts")).alias("mean_receipt"), "trading_days",
        (F.col("receipts") / F.col("trading_days")).alias("receipts_per_day"),
        (sales / F.col("trading_days")).alias("sales_per_day"))


def receipt_weekday_intervals(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    """Mean receipt value per weekday (Monday 0) with its Student t interval; a receipt counts on its first day."""
    receipts = clean_lines(spark, tables_dir, ["day"]).groupBy("txn_id").agg(
        F.min("day").alias("day"), money_sum("amount").cast("double").alias("value"))
    per_day = receipts.groupBy(F.weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("value")).alias("std"))
    half = t_quantile(F.lit((1 + level) / 2), F.col("receipts") - 1) * F.col("std") / F.sqrt("receipts")
    return per_day.withColumn("_half", half).select(
        "weekday", "receipts", "mean", "std", (F.col("mean") - F.col("_half")).alias("lower"),
        (F.col("mean") + F.col("_half")).alias("upper"))


def article_pareto_share(spark: SparkSession, tables_dir: str, cut: float = 0.8) -> DataFrame:
    """Per article group, the best sellers that together reach ``cut`` of group sales.

    The running share is a window per group over the aggregated
    (group, article) table, whose size is bounded by the catalogue.
    """
    lines = clean_lines(spark, tables_dir, ["article_id"])
    articles = read_table(spark, tables_dir, "articles").select(
        "article_id", F.coalesce(trim_ws(F.col("grp")), F.lit("unknown")).alias("grp"))
    per_article = (lines.groupBy("article_id").agg(money_sum("amount").alias("sales"))
                   .join(articles, "article_id", "inner"))
    order = Window.partitionBy("grp").orderBy(F.desc("sales"), F.asc("article_id"))
    running = Window.partitionBy("grp").orderBy(F.desc("sales"), F.asc("article_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("grp")
    ranked = per_article.select(
        "grp", "article_id", "sales",
        F.row_number().over(order).alias("rank"),
        F.sum("sales").over(running).alias("_run"),
        F.sum("sales").over(whole).alias("_total"))
    kept = ranked.filter((F.col("_total") > 0) &
                         (((F.col("_run") - F.col("sales")) / F.col("_total")) < cut))
    return kept.select("grp", "article_id", F.col("sales").cast("double").alias("sales"),
                       F.col("rank").cast("int").alias("rank"),
                       (F.col("_run") / F.col("_total")).cast("double").alias("cum_share"))


def receipt_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts outside the Tukey fences (1.5 IQR) of their store, with exact quartiles."""
    receipts = receipt_values(clean_lines(spark, tables_dir, ["store_id", "day"]))
    quartiles = quantile_columns(receipts, "value", [0.25, 0.75], ["q1", "q3"], ["store_id"])
    fences = quartiles.select(
        "store_id", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high"))
    flagged = receipts.join(fences, "store_id").filter(
        (F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    return flagged.select("txn_id", "store_id", "value", "low", "high",
                          F.when(F.col("value") < F.col("low"), "low").otherwise("high").alias("side"))


def store_top_articles(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` articles per store by quantity; ties share a rank."""
    qty = clean_lines(spark, tables_dir, ["store_id", "article_id", "qty"]).groupBy("store_id", "article_id").agg(
        F.sum(F.col("qty").cast("long")).alias("qty"))
    ranked = qty.withColumn("rank", F.rank().over(
        Window.partitionBy("store_id").orderBy(F.desc("qty"))).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("store_id", "article_id", "qty", "rank")


def article_catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article names in one spelling; group labels mapped to their most common spelling."""
    articles = read_table(spark, tables_dir, "articles")
    grp = trim_ws(F.col("grp"))
    spellings = (articles.filter(F.col("grp").isNotNull())
                 .select(F.lower(grp).alias("_key"), grp.alias("_spelling"))
                 .groupBy("_key", "_spelling").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("_key").agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_spelling").alias("s")))
                                      .alias("_best"))
                 .select("_key", F.col("_best.s").alias("grp_clean")))
    name = F.lower(F.regexp_replace(trim_ws(F.col("name")), r"\s+", " "))
    return (articles.withColumn("_key", F.lower(grp))
            .join(spellings, "_key", "left")
            .select("article_id", name.alias("name_clean"), "grp_clean", "subgrp"))


def article_copurchase_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of each article in the graph of articles bought on the same receipt.

    Each receipt lists its articles once and pairs them in one direction, so
    the pairs are bounded by the receipt's line count.
    """
    baskets = clean_lines(spark, tables_dir, ["article_id"]).groupBy("txn_id").agg(F.collect_set("article_id").alias("held"))
    # Lines without a receipt number share no receipt.  They are left out after the grouping, so that both figures use one.
    linked = baskets.select("held", F.explode(F.when(F.col("txn_id").isNotNull(), F.col("held"))).alias("a"))
    edges = linked.select("a", F.explode("held").alias("b")).where("a < b").distinct()
    degree = edges.select(F.explode(F.array("a", "b")).alias("article_id")).groupBy("article_id").agg(F.count(F.lit(1)).alias("degree"))
    receipts = baskets.select(F.explode("held").alias("article_id")).groupBy("article_id").agg(F.count(F.lit(1)).alias("receipts"))
    return degree.join(receipts, "article_id").select(
        "article_id", "degree", "receipts", (F.col("degree") % 2 == 1).alias("odd"))


# --------------------------------------------------------------------------- store days

def latest_store_days(store_days: DataFrame) -> DataFrame:
    """Current figures per (store, day): latest ``loaded_at`` wins, then larger sales."""
    return latest_per_key(store_days, ["store_id", "day"], ["loaded_at", "sales"], extra_count="versions")


STORE_DAY_COLUMNS = ["store_id", "day", "sales", "customers", "open", "loaded_at"]


def merge_store_days(batch: DataFrame, target: str, batch_id: int) -> None:
    """Merges one delivery of store days into the table at ``target``.

    Every delivery leaves a full copy of the table in a folder named after it, and
    the last one counts.  ``batch_id`` grows from delivery to delivery, so one that
    is applied again after a stop is passed over.
    """
    spark = batch.sparkSession
    rows = batch.select(*STORE_DAY_COLUMNS, F.lit(1).cast("long").alias("versions"))
    current = current_store_days(spark, target)
    if current is not None:
        if (current.agg(F.max("batch")).first()[0] or 0) >= batch_id:
            return
        rows = rows.unionByName(current.drop("batch"))
    newest = F.max(F.struct("loaded_at", "sales", "customers", "open")).alias("newest")
    merged = rows.groupBy("store_id", "day").agg(newest, F.sum("versions").alias("versions"))
    merged.select("store_id", "day", "newest.*", "versions").write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def current_store_days(spark: SparkSession, target: str) -> DataFrame | None:
    """The table after the last delivery, or None before the first."""
    schema = read_schema("store_days", STORE_DAY_COLUMNS).add("versions", "long").add("batch", "long")
    saved = read_if_present(spark, target, schema)
    return saved.where(F.col("batch") == (saved.agg(F.max("batch")).first()[0] or 0)) if saved is not None else None


def store_days_upsert_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Applies the deliveries of each quarter of a year in turn; a restart goes on after the last one applied."""
    store_days = read_table(spark, tables_dir, "store_days")
    number = 4 * F.year("loaded_at") + F.quarter("loaded_at")
    target = os.path.join(out_dir, "store_days")
    for batch_id in sorted(r["id"] for r in store_days.select(number.alias("id")).distinct().collect()):
        merge_store_days(store_days.where(number == batch_id), target, batch_id)
    current = current_store_days(spark, target)
    if current is None:
        current = store_days.limit(0).withColumn("versions", F.lit(0).cast("long"))
    return current.select(*STORE_DAY_COLUMNS, "versions")


def store_days_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current store-day table after all deliveries (whole job, written to a fresh output folder)."""
    return store_days_upsert_job(spark, tables_dir, output_dir(spark, "store_days_upsert"))


def _store_day_features(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    cur = latest_store_days(store_days)
    holiday = trim_ws(F.col("state_holiday")) != "0"
    by_day = Window.partitionBy("store_id").orderBy("day")
    past = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = Window.partitionBy("store_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hday = F.when(holiday, F.col("day"))
    promo = F.col("promo").cast("int")
    feats = cur.select(
        "store_id", "day", "sales", "open", "promo",
        F.datediff("day", F.last(hday, ignorenulls=True).over(past)).alias("days_since_holiday"),
        F.datediff(F.last(hday, ignorenulls=True).over(future), "day").alias("days_until_holiday"),
        F.sum(promo).over(by_day.rowsBetween(-6, 0)).cast("int").alias("promo_last7"),
        F.sum(promo).over(by_day.rowsBetween(0, 6)).cast("int").alias("promo_next7"))
    attrs = stores.select("store_id", "store_type", "competition_open_year", "competition_open_month")
    months = (12 * (F.year("day") - F.col("competition_open_year"))
              + (F.month("day") - F.col("competition_open_month")))
    return feats.join(attrs, "store_id", "left").select(
        "store_id", "day", "sales", "open", "promo", "store_type", "days_since_holiday",
        "days_until_holiday", "promo_last7", "promo_next7",
        F.when(months.isNotNull(), F.greatest(months, F.lit(0))).cast("int").alias("competition_months"))


def store_day_features_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the store-day feature table and a report of store days without attributes."""
    store_days = read_table(spark, tables_dir, "store_days")
    stores = read_table(spark, tables_dir, "stores")
    feats = _store_day_features(store_days, stores)
    written = write_parquet(feats, os.path.join(out_dir, "store_day_features"))
    orphans = written.join(stores.select("store_id"), "store_id", "left_anti").count()
    with open(os.path.join(out_dir, "report.json"), "w", encoding="utf-8") as handle:
        handle.write('{"store_days_without_store": %d}\n' % orphans)
    return written


def store_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-day features (whole job, written to a fresh output folder)."""
    return store_day_features_job(spark, tables_dir, output_dir(spark, "store_day_features"))


def store_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sales per store on a complete Monday-to-Sunday week spine."""
    cur = latest_store_days(read_table(spark, tables_dir, "store_days"))
    week_end = F.date_add(F.date_trunc("week", F.col("day")).cast("date"), 6)
    weekly = cur.groupBy("store_id", week_end.alias("week_end")).agg(
        money_sum("sales").alias("_sales"), F.count(F.lit(1)).alias("days"))
    spine = weekly.groupBy("store_id").agg(F.min("week_end").alias("a"), F.max("week_end").alias("b")).select(
        "store_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return spine.join(weekly, ["store_id", "week_end"], "left").select(
        "store_id", "week_end", F.coalesce(F.col("_sales").cast("double"), F.lit(0.0)).alias("sales"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"))


def signed_rank_tests(differences: DataFrame, key: str) -> DataFrame:
    """Wilcoxon signed-rank test of the column ``d`` per ``key``: rank sums, z with ties allowed for, and p."""
    counts = differences.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    moved = differences.filter("d <> 0").select(key, F.abs("d").alias("size"), (F.col("d") > 0).alias("up"))
    ranks = value_counts_with_rank(moved, "size", [key])
    sums = moved.join(ranks, [key, "size"]).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("up"), F.col("avg_rank")).otherwise(0.0)).alias("w_plus"),
        F.sum(F.when(F.col("up"), 0.0).otherwise(F.col("avg_rank"))).alias("w_minus"),
        F.sum(F.col("_n") * F.col("_n") - 1).cast("double").alias("ties"))  # t * t - 1 from each of t tied values
    n = F.col("n")
    z = (F.least("w_plus", "w_minus") - n * (n + 1) / 4) / F.sqrt(n * (n + 1) * (2 * n + 1) / 24 - F.col("ties") / 48)
    tested = counts.join(sums.withColumn("z", z), key, "left").fillna(0, ["n"]).fillna(0.0, ["w_plus", "w_minus"])
    return tested.select(key, "total", "n", "w_plus", "w_minus", F.least("w_plus", "w_minus").alias("w"), "z",
                         normal_two_sided_p(F.col("z")).alias("p"))


def store_promo_signed_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday, whether stores sell more on promotion days than on others."""
    cur = latest_store_days(read_table(spark, tables_dir, "store_days")).filter("open")
    mean = lambda promo: (F.sum(F.when(F.col("promo") == promo, F.col("sales").cast(MONEY))).cast("double")
                          / F.count_if(F.col("promo") == promo))
    both = cur.groupBy("day_of_week", "store_id").agg(
        F.when(F.count_if(F.col("promo")) * F.count_if(~F.col("promo")) > 0, mean(True) - mean(False)).alias("d"))
    return signed_rank_tests(both.filter("d is not null"), "day_of_week").withColumnRenamed("total", "stores")


def store_rolling_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-row mean and sample std of daily sales and the lag-7 difference."""
    cur = latest_store_days(read_table(spark, tables_dir, "store_days"))
    w = Window.partitionBy("store_id").orderBy("day")
    frame = w.rowsBetween(-6, 0)
    full = F.count(F.lit(1)).over(frame) == 7
    lag7 = F.lag("sales", 7).over(w)
    return cur.select(
        "store_id", "day", "sales",
        F.when(full, F.avg("sales").over(frame)).alias("mean7"),
        F.when(full, F.stddev_samp("sales").over(frame)).alias("std7"),
        lag7.alias("lag7"), (F.col("sales") - lag7).alias("diff7"))


def store_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores by type and assortment with row, column and grand totals ('All')."""
    stores = read_table(spark, tables_dir, "stores").select(
        F.coalesce("store_type", F.lit("null")).alias("t"), F.coalesce("assortment", F.lit("null")).alias("a"))
    cube = stores.cube("t", "a").agg(F.count(F.lit(1)).alias("n"),
                                     F.grouping("t").alias("gt"), F.grouping("a").alias("ga"))
    return cube.select(F.when(F.col("gt") == 1, "All").otherwise(F.col("t")).alias("store_type"),
                       F.when(F.col("ga") == 1, "All").otherwise(F.col("a")).alias("assortment"), "n")


def store_monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per store, long form, on the month span of all stores."""
    cur = latest_store_days(read_table(spark, tables_dir, "store_days"))
    monthly = cur.groupBy("store_id", F.trunc("day", "month").alias("month")).agg(
        money_sum("sales").alias("_sales"))
    span = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).first()
    if span is None or span["a"] is None:
        return monthly.select("store_id", "month", F.col("_sales").cast("double").alias("sales")).limit(0)
    months = F.sequence(F.lit(span["a"]), F.lit(span["b"]), F.expr("INTERVAL 1 MONTH"))
    spine = monthly.select("store_id").distinct().select("store_id", F.explode(months).alias("month"))
    return spine.join(monthly, ["store_id", "month"], "left").select(
        "store_id", "month", F.coalesce(F.col("_sales").cast("double"), F.lit(0.0)).alias("sales"))


def date_dimension(days: DataFrame) -> DataFrame:
    """Calendar attributes for a one-column ``day`` table."""
    d = F.col("day")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"), (F.weekday(d) + 1).alias("iso_dow"),
        F.weekday(d).alias("weekday0"), (F.weekday(d) >= 5).alias("is_weekend"),
        F.date_format(d, "MMMM").alias("month_name"), F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"), F.date_trunc("week", d).cast("date").alias("week_start"))


def retail_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension for every day from the first to the last store day."""
    span = read_table(spark, tables_dir, "store_days").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.filter(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    return date_dimension(days)


def store_naive_backtest(spark: SparkSession, tables_dir: str, step: int = 28, warmup: int = 56,
                         horizons: int = 7) -> DataFrame:
    """Rolling-origin backtest of the seven-day seasonal naive forecast.

    Each actual day is matched to the cutoffs it follows by 1..7 days with
    date arithmetic, and to its forecast (the same weekday one week before)
    by an equi-join; no cutoff-by-day cross product is built.
    """
    cur = latest_store_days(read_table(spark, tables_dir, "store_days"))
    span = cur.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span is None or span["first"] is None:
        first = last = None
    else:
        first, last = span["first"], span["last"]
    open_days = cur.filter(F.col("open")).select("store_id", "day", "sales")
    actual = open_days.select("store_id", F.col("day").alias("target"), F.col("sales").alias("actual"),
                              F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    actual = actual.withColumn("cutoff", F.date_sub("target", F.col("horizon")))
    actual = actual.filter((F.datediff(F.lit(last), "cutoff") % step == 0)
                           & (F.datediff("cutoff", F.lit(first)) >= warmup)
                           & (F.col("cutoff") <= F.lit(last)))
    forecast = open_days.select("store_id", F.date_add("day", 7).alias("target"), F.col("sales").alias("forecast"))
    pairs = actual.join(forecast, ["store_id", "target"])
    err = F.col("actual") - F.col("forecast")
    pct = F.when(F.col("actual") != 0, err / F.col("actual"))
    return pairs.groupBy("cutoff", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg(F.abs(pct)).alias("mape"),
        F.sqrt(F.avg(pct * pct)).alias("rmspe")).select(
        "cutoff", F.col("horizon").cast("int").alias("horizon"), "n", "rmse", "mae", "mape", "rmspe")


# --------------------------------------------------------------------------- sessions

# A good session line after trimming: viewed ids, one ';', bought ids (maybe none).
SESSION_PATTERN = r"^[0-9]{1,18}(,[0-9]{1,18})*;([0-9]{1,18}(,[0-9]{1,18})*)?$"


def split_session_lines(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    line = trim_ws(F.col("line"))
    good = sessions.filter(line.rlike(SESSION_PATTERN))
    bad = sessions.filter(~line.rlike(SESSION_PATTERN)).withColumn("reason", F.lit("malformed line"))
    parts = F.split(line, ";")
    right = F.try_element_at(parts, F.lit(2))
    parsed = good.select(
        "session_id",
        F.transform(F.split(F.try_element_at(parts, F.lit(1)), ","), lambda x: x.cast("bigint")).alias("viewed"),
        F.when(right == "", F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.split(right, ","), lambda x: x.cast("bigint"))).alias("bought"))
    return parsed, bad


def session_lines_parse_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    parsed, bad = split_session_lines(read_table(spark, tables_dir, "view_sessions"))
    write_quarantine(bad, os.path.join(out_dir, "quarantine", "view_sessions"))
    return write_parquet(parsed, os.path.join(out_dir, "sessions"))


def session_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewed and bought id lists per good session; malformed lines quarantined."""
    return session_lines_parse_job(spark, tables_dir, output_dir(spark, "session_lines_parse"))


def _session_views(parsed: DataFrame) -> DataFrame:
    return parsed.select("session_id", F.posexplode("viewed").alias("pos", "article_id"))


def _ranked_recommendations(parsed: DataFrame, popularity: DataFrame) -> DataFrame:
    """Distinct viewed articles per session ranked by ``popularity.cnt``, ties by first view."""
    firsts = _session_views(parsed).groupBy("session_id", "article_id").agg(F.min("pos").alias("first_pos"))
    scored = firsts.join(popularity, "article_id", "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    w = Window.partitionBy("session_id").orderBy(F.desc("cnt"), F.asc("first_pos"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def session_recommend_popular(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k of each session's distinct views by global view count."""
    parsed, _ = split_session_lines(read_table(spark, tables_dir, "view_sessions"))
    views = _session_views(parsed).groupBy("article_id").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = _ranked_recommendations(parsed, views)
    return ranked.filter(F.col("rank") <= k).select("session_id", "rank", "article_id")


def recommendation_metrics(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Mean precision@k and recall@k of view- and purchase-popularity recommendations."""
    parsed, _ = split_session_lines(read_table(spark, tables_dir, "view_sessions"))
    views = _session_views(parsed).groupBy("article_id").agg(F.count(F.lit(1)).alias("cnt"))
    buys = parsed.select(F.explode("bought").alias("article_id")).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    buyers = parsed.filter(F.size("bought") > 0)
    truth = buyers.select("session_id", F.explode("bought").alias("article_id")).distinct()
    n_bought = truth.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_bought"))
    results = []
    for method, popularity in (("views", views), ("purchases", buys)):
        recs = _ranked_recommendations(buyers, popularity).filter(F.col("rank") <= max(ks))
        hits = recs.join(truth.withColumn("hit", F.lit(1)), ["session_id", "article_id"], "left")
        for k in ks:
            per_session = (hits.filter(F.col("rank") <= k).groupBy("session_id")
                           .agg(F.sum(F.coalesce("hit", F.lit(0))).alias("hits")))
            per_session = n_bought.join(per_session, "session_id", "left").fillna(0, ["hits"])
            results.append(per_session.agg(
                F.lit(method).alias("method"), F.lit(k).alias("k"),
                F.count(F.lit(1)).alias("sessions"),
                F.avg(F.col("hits") / k).alias("precision"),
                F.avg(F.col("hits") / F.col("n_bought")).alias("recall")))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
