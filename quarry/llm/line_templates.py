"""Removal of recurring lines by log templates.

Boilerplate lines often differ in a name or a number.  As in a log parser's
fixed-depth tree, lines are filed by their number of words and their leading
words, with numbers masked.  In each leaf that enough documents reach, the words
that many lines hold at the same place are constant and the others are variable
fields.  How many are needed depends on the template: in a large corpus each
value of a field is common too, only less so than the words around it.  So every
level of frequency is tried, each twice the one below.  Lines reduced to their
constants are templates; a line is dropped if one of its templates consists mostly
of constants and stands in enough different documents.

All counts are grouped sums over all lines, so no leaf is gathered anywhere.

Defined results: a null text has no lines and gives an empty text; blank lines
stay; a line without a letter, such as a row of a table, recurs only as it
stands, since masked numbers would leave nothing constant; rows are counted
as documents of their own, repeats included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality_rules import SPACE
from quarry.llm.storage import bind, broadcast_if_small, stage_table
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class TemplateRules:
    """``depth``: leading words in the tree; ``min_constant``: percentage of constant words in a template."""

    depth: int = 3
    min_documents: int = 10
    min_constant: int = 60


def _words(line: Column) -> Column:
    """The words of a line, with numbers masked; a line without a letter is one word, a blank one an empty word."""
    plain = F.btrim(line, F.lit(SPACE))
    return F.when(plain.rlike("\\p{L}"), F.split(F.regexp_replace(plain, "[0-9]+", "0"), "[ \\t-\\r]+")).otherwise(F.array(plain))


def _leaf(line: Column, rules: TemplateRules) -> Column:
    """The leaf of a line, or null for a blank line."""
    return bind(_words(line), lambda words: F.when(words[0] != "", F.xxhash64(
        F.size(words), *[F.get(words, F.lit(i)) for i in range(rules.depth)])))


def candidate_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """The array ``templates`` of each ``id`` whose templates' lines stand in enough documents, added up.

    ``lines`` has ``id``, ``line``, ``leaf`` and the number of ``documents`` with the line.  A document
    counts once for each of its lines here, so a candidate may still stand in too few of them.
    """
    split = _words(F.col("line"))
    words = lines.select("id", "leaf", "documents", F.size(split).alias("n_words"), F.posexplode(split).alias("at", "word"))
    common = words.groupBy("leaf", "at", "word").agg(F.sum("documents").alias("n")) \
        .where(F.col("n") >= rules.min_documents) \
        .select("leaf", "at", "word", F.floor(F.log2(F.col("n") / rules.min_documents)).cast("int").alias("level"))
    held = words.join(common, ["leaf", "at", "word"]).groupBy("id", "leaf", "documents", "n_words").agg(
        F.collect_list(F.struct("level", F.xxhash64("at", "word").alias("place"))).alias("held"))
    # One candidate per level: the words that are at least so common, whatever fills the other places.
    candidates = F.transform(F.array_distinct("held.level"), lambda level: F.array_sort(F.transform(
        F.filter("held", lambda w: w["level"] >= level), lambda w: w["place"])))
    mostly = F.filter(candidates, lambda c: 100 * F.size(c) >= rules.min_constant * F.col("n_words"))
    templates = stage_table(held.select("id", "documents", F.explode(F.array_distinct(F.transform(
        mostly, lambda c: F.xxhash64("leaf", c)))).alias("template")), "line-templates")
    recurring = templates.groupBy("template").agg(F.sum("documents").alias("n")) \
        .where(F.col("n") >= rules.min_documents)
    return templates.join(recurring, "template").groupBy("id").agg(F.collect_list("template").alias("templates"))


def drop_recurring_lines(docs: DataFrame, text: str = "text", rules: TemplateRules = TemplateRules(),
                         carry: list[str] | None = None) -> DataFrame:
    """Every document as struct ``row`` with ``n_lines``, ``n_dropped`` and the remaining ``kept_text``."""
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
                        F.split(F.col(text), "\n").alias("lines"), F.monotonically_increasing_id().alias("doc"))
    packed = stage_table(split.withColumn("leaves", F.transform("lines", lambda x: _leaf(x, rules))), "text-lines")
    busy = stage_table(packed.select(F.explode(F.array_distinct("leaves")).alias("leaf")).where("leaf is not null")
                       .groupBy("leaf").count().where(F.col("count") >= rules.min_documents).select("leaf"), "busy-leaves")
    lines = packed.select(F.explode(F.array_distinct(F.arrays_zip("lines", "leaves"))).alias("of")).select(
        F.col("of.lines").alias("line"), F.col("of.leaves").alias("leaf"))
    counted = lines.join(broadcast_if_small(busy), "leaf", "left_semi").groupBy("line", "leaf").agg(
        F.count(F.lit(1)).alias("documents"))
    counted = stage_table(counted.withColumn("id", F.xxhash64("line")), "busy-lines")
    return _cut(packed, stage_table(candidate_templates(counted, rules), "recurring-lines"), rules)


def _cut(packed: DataFrame, candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Removes the lines of which a template stands in enough of the documents."""
    places = packed.select("doc", F.posexplode(F.transform("lines", lambda x: F.xxhash64(x))).alias("at", "id"))
    held = stage_table(places.join(broadcast_if_small(candidates), "id").select(
        "doc", "at", F.explode("templates").alias("template")), "template-places")
    recurring = held.select("doc", "template").distinct().groupBy("template").count() \
        .where(F.col("count") >= rules.min_documents).select("template")
    dropped = stage_table(held.join(broadcast_if_small(stage_table(recurring, "recurring-templates")), "template", "left_semi")
                          .groupBy("doc").agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    places_left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(places_left, lambda i: F.get("lines", i)))
    out = packed.join(broadcast_if_small(dropped), "doc", "left").withColumn("kept", kept)
    size = lambda c: F.coalesce(F.when(F.col(c).isNotNull(), F.size(c)), F.lit(0)).cast("long")
    return out.select("row", size("lines").alias("n_lines"), (size("lines") - size("kept")).alias("n_dropped"),
                      F.coalesce(F.array_join("kept", "\n"), F.lit("")).alias("kept_text"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts of the ``documents`` table without recurring lines, as counts and a digest."""
    cut = drop_recurring_lines(read_table(spark, sf_dir, "documents"), carry=["doc_id"])
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
