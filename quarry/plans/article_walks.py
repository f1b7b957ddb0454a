"""Random walks over articles that are bought together, the usual input for article embeddings.

An article is left for another in proportion to the receipts that hold both.  The
choice is a lookup: an article's links lie end to end on a line as long as their weights, which is cut
into as many equal parts as there are links.  A walker draws a point on the
line, so it meets one or two links of its part in a join, however many the article
has; and the walkers at a popular article spread over all of its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.retail import clean_lines
from quarry.session import cut_lineage

WALKS = 100
LENGTH = 16
#: Steps between two written states, so that a lost executor repeats few of them.
STEPS_PER_STATE = 5


def shared_receipts(lines: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``weight``: receipts with both articles, in both directions.  A receipt has at most 60 lines."""
    held = lines.groupBy("txn_id").agg(F.collect_set("article_id").alias("held")).where(F.size("held") > 1)
    return held.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b")) \
        .where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def link_parts(links: DataFrame) -> DataFrame:
    """Links by part of their article's line: ``at``, ``part``, ``to``, and the points ``low`` to ``high`` that lead there."""
    before = Window.partitionBy("a").orderBy("b")
    placed = links.withColumn("high", F.sum("weight").over(before)).withColumn("low", F.col("high") - F.col("weight")) \
        .join(article_lines(links), "a")
    part = lambda point: F.expr(f"({point}) * parts div length")
    return placed.select(F.col("a").alias("at"), F.col("b").alias("to"), "low", "high",
                         F.explode(F.sequence(part("low"), part("high - 1"))).alias("part"))


def article_lines(links: DataFrame) -> DataFrame:
    """The ``length`` of each article's line and its number of ``parts``."""
    return links.groupBy("a").agg(F.sum("weight").alias("length"), F.count(F.lit(1)).alias("parts"))


def random_walks(links: DataFrame, walks: int = WALKS, length: int = LENGTH, seed: int = 0) -> DataFrame:
    """``walks`` walks of ``length`` articles from every article with a link; the same ones in every run."""
    lines = cut_lineage(article_lines(links)).withColumnRenamed("length", "total").withColumnRenamed("a", "at")
    parts = cut_lineage(link_parts(links))
    state = lines.select(F.col("at").alias("article_id"), F.explode(F.sequence(F.lit(1), F.lit(walks))).alias("walk"),
                         "at", F.array("at").alias("path"))
    for step in range(1, length):
        point = F.pmod(F.xxhash64(F.lit(seed), "article_id", "walk", F.lit(step)), F.col("total"))
        drawn = state.join(lines, "at").withColumn("point", point).withColumn("part", F.expr("point * parts div total"))
        state = drawn.join(parts, ["at", "part"]).where("low <= point and point < high").select(
            "article_id", "walk", F.col("to").alias("at"), F.concat("path", F.array("to")).alias("path"))
        if step % STEPS_PER_STATE == 0:
            state = cut_lineage(state)
    return state.select("article_id", "walk", "path")


def article_random_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hundred walks of 16 articles from every article that was bought together with another."""
    return random_walks(cut_lineage(shared_receipts(clean_lines(spark, tables_dir, ["article_id"]))))
