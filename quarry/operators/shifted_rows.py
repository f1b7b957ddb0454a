"""Rows that hold another row's values, shifted by some columns.

Snapshots of a moving window, such as the last 40 days of a series, overlap: the
newest values of an older snapshot stand further back in a newer one.  Each row
offers the hash of its beginning and of its end for every shift, so rows that
continue each other meet in a join on equal hashes, and no two rows are compared.
The links are then followed by jumps of doubling length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _run_key(values: Column, lag: Column) -> Column:
    """128 bits that stand for a run of values, nulls included, and its shift."""
    marked = F.transform(values, lambda v: F.struct(v.isNull(), v))
    return F.struct(F.xxhash64(lag, marked), F.xxhash64(marked, lag))


def _runs(rows: DataFrame, row_id: str, lags: int, shifted: bool) -> DataFrame:
    """A row per ``lag`` with the key of the values that the row shares with its neighbour at that shift."""
    lagged = rows.select(row_id, "values", F.explode(F.sequence(F.lit(1), F.least(F.lit(lags), F.size("values") - 1))).alias("lag"))
    length = F.size("values") - F.col("lag")
    run = F.slice("values", F.col("lag") + 1 if shifted else F.lit(1), length)
    # Equal values all along would continue any other such row; nulls count as a value here.
    varied = F.exists("run", lambda v: ~v.eqNullSafe(F.col("run")[0]))
    return lagged.withColumn("run", run).where(varied).select(row_id, "lag", _run_key(F.col("run"), F.col("lag")).alias("key"))


def followers(rows: DataFrame, row_id: str, values: str, max_lag: int) -> DataFrame:
    """``row_id``, ``next_id`` and ``lag`` for each row that another one continues.

    The smallest shift wins, then the smallest id.  Lists of values have equal lengths of two or more.
    """
    rows = rows.select(row_id, F.col(values).alias("values"))
    # Of the rows with one key, the two smallest ids are enough: one of them may be the row itself.
    order = Window.partitionBy("lag", "key").orderBy(row_id)
    ends = _runs(rows, row_id, max_lag, True).withColumn("at", F.row_number().over(order)).where("at <= 2") \
        .groupBy("lag", "key").agg(F.collect_list(row_id).alias("ids"))
    found = _runs(rows, row_id, max_lag, False).join(ends, ["lag", "key"]).withColumn(
        "next_id", F.array_min(F.filter("ids", lambda i: i != F.col(row_id)))).where("next_id is not null")
    return found.groupBy(row_id).agg(F.min(F.struct("lag", "next_id")).alias("to")).select(row_id, "to.next_id", "to.lag")


def follow_to_end(links: DataFrame, row_id: str, next_id: str) -> DataFrame:
    """``last_id`` and ``steps`` of the way from every row over ``next_id``; both null if it never ends.

    Each round doubles the steps taken.  When a round ends no further way, the rest run in circles.
    """
    state = cut_lineage(links.select(F.col(row_id), F.coalesce(next_id, row_id).alias("at"),
                                     F.col(next_id).isNotNull().cast("int").alias("steps"), F.col(next_id).isNull().alias("done")))
    open_ways = None
    while (left := state.where("not done").count()) != open_ways and left:
        open_ways = left
        ahead = state.select(F.col(row_id).alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), F.col("done").alias("_done"))
        moved = state.where("not done").join(ahead, "at").select(
            row_id, F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_done").alias("done"))
        state = cut_lineage(state.where("done").unionByName(moved))
    return state.select(row_id, F.when(F.col("done"), F.col("at")).alias("last_id"), F.when(F.col("done"), F.col("steps")).alias("steps"))


def _numbered(rows: DataFrame, row_id: str) -> DataFrame:
    """Adds ``_no``, a number that orders rows as their ids do; equal ids share the ``_place`` of their first row, null has none."""
    placed = rows.sort(row_id).withColumn("_place", F.monotonically_increasing_id())
    first = F.min("_place").over(Window.partitionBy(row_id))
    return cut_lineage(placed.withColumn("_no", F.when(F.col(row_id).isNotNull(), first)))


def order_shifted_rows(rows: DataFrame, row_id: str, values: str, max_lag: int) -> DataFrame:
    """Every row with the row that continues it, the shift between them, and the end of its chain.

    Each row meets others once per shift, so numbers stand for the ids until the end.
    """
    numbered = _numbered(rows.select(row_id, F.col(values).alias("values")), row_id)
    links = cut_lineage(numbered.select("_no").join(followers(numbered, "_no", "values", max_lag), "_no", "left"))
    found = links.join(follow_to_end(links, "_no", "next_id").withColumnRenamed("last_id", "_last"), "_no").withColumnRenamed("next_id", "_next")
    ids = numbered.where("_no = _place")
    for number, name in (("_no", row_id), ("_next", "next_id"), ("_last", "last_id")):
        found = found.join(ids.select(F.col("_no").alias(number), F.col(row_id).alias(name)), number, "left")
    return found.select(row_id, "next_id", "lag", "last_id", "steps")
