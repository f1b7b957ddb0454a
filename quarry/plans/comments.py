"""Comment-text jobs: cleaning, statistics, vocabulary, TF-IDF, label studies and models.

Input is the ``comments`` table (``comment_id``, ``comment_text`` and six
0/1 labels that are all null on unlabelled rows).  Tokenising, counting and
weighting are regular-expression and aggregate expressions, so the text
never leaves the JVM; per-comment groups are bounded by one comment's
length, and every per-term aggregate is combined map-side before its
shuffle, so a term used in a third of all comments does not land in one
task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators.ranking import ranked_ids
from quarry.session import output_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import COMMENT_LABELS, read_table

MIN_TERM_COUNT = 5
SEQUENCE_LENGTH = 100


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def with_clean_text(df: DataFrame) -> DataFrame:
    return df.withColumn("clean_text", tx.normalize(F.col("comment_text")))


def comment_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text per comment (see ``quarry.functions.text.normalize``)."""
    return with_clean_text(comments(spark, tables_dir)).select("comment_id", "clean_text")


def comment_text_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of characters, words, unique words, capitals, punctuation and smileys per comment."""
    text = F.col("comment_text")
    words = tx.matches(text, tx.WORD)
    stats = comments(spark, tables_dir).select(
        "comment_id",
        F.char_length(text).cast("int").alias("n_chars"),
        F.size(words).cast("int").alias("n_words"),
        F.size(F.array_distinct(F.transform(words, F.lower))).cast("int").alias("n_unique"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("int").alias("n_upper"),
        tx.count_chars(text, tx.PUNCTUATION).cast("int").alias("n_punct"),
        sum((tx.count_substring(text, s) for s in tx.SMILEYS), F.lit(0)).cast("int").alias("n_smileys"))
    return stats.select(
        "*",
        F.when(F.col("n_chars") > 0, F.col("n_upper") / F.col("n_chars")).alias("caps_ratio"),
        F.when(F.col("n_words") > 0, F.col("n_unique") / F.col("n_words")).alias("unique_ratio"))


def comment_entities(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most mentioned IP addresses, links and user names, per kind.

    Each kind is matched on the text as it stands when normalisation
    reaches that step, so an address inside a link counts as a link only.
    """
    text = F.col("comment_text")
    found = comments(spark, tables_dir).select(
        "comment_id",
        F.array(
            F.struct(F.lit("link").alias("kind"), tx.matches(tx.without_markup(text), tx.LINK).alias("values")),
            F.struct(F.lit("ip").alias("kind"), tx.matches(tx.without_links(text), tx.IPV4).alias("values")),
            F.struct(F.lit("user").alias("kind"),
                     F.transform(tx.matches(tx.without_ips(text), tx.USER_TAG),
                                 lambda tag: F.regexp_extract(tag, tx.USER_NAME, 1)).alias("values")),
        ).alias("kinds"))
    mentions = (found.select("comment_id", F.inline("kinds"))
                .select("comment_id", "kind", F.explode("values").alias("value")))
    counts = mentions.groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("comment_id").alias("comments"))
    order = Window.partitionBy("kind").orderBy(F.desc("mentions"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("kind", F.col("rank").cast("int"), "value", "mentions", "comments")


# --------------------------------------------------------------------------- tokens and vocabulary

def comment_tokens(df: DataFrame) -> DataFrame:
    """One row per token occurrence: ``comment_id``, ``pos`` (0-based) and ``term``."""
    return with_clean_text(df).select("comment_id", F.posexplode(tx.tokens(F.col("clean_text"))).alias("pos", "term"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences and distinct comments per term."""
    per_doc = tokens.groupBy("comment_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    return per_doc.groupBy("term").agg(F.sum("tf").alias("count"), F.count(F.lit(1)).alias("docs"))


def vocabulary(df: DataFrame, min_count: int = MIN_TERM_COUNT) -> DataFrame:
    kept = term_counts(comment_tokens(df)).filter(F.col("count") >= min_count)
    return ranked_ids(kept, "count", "term").select("term", "id", "count", "docs")


def comment_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms seen at least five times, with ids by descending count (ties by term)."""
    return vocabulary(comments(spark, tables_dir))


# --------------------------------------------------------------------------- TF-IDF

def tfidf(df: DataFrame) -> DataFrame:
    """Smoothed TF-IDF per (comment, term) with L2-normalised comments.

    idf = ln((1 + N) / (1 + df)) + 1 over N comment rows.  The per-term
    document counts are an aggregate joined back on the term; the joined
    side has one row per term, so adaptive execution can split a hot term
    on the other side.
    """
    tokens = comment_tokens(df)
    tf = tokens.groupBy("comment_id", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    n_docs = df.select(F.count(F.lit(1)).alias("n"))
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.crossJoin(F.broadcast(n_docs)).select(
        "term", (F.log((1.0 + F.col("n")) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    raw = tf.join(idf, "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("comment_id")))
    return raw.select("comment_id", "term", "tf", (F.col("_w") / norm).alias("weight"))


def comment_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every term of every comment (rows sum to one in squares)."""
    return tfidf(comments(spark, tables_dir))


def label_rows(df: DataFrame) -> DataFrame:
    """One row per (comment, label name) for labels equal to 1."""
    stacked = F.array(*[F.when(F.col(lab) == 1, F.lit(lab)) for lab in COMMENT_LABELS])
    return df.select("comment_id", F.explode(F.array_compact(stacked)).alias("label"))


def comment_top_terms_by_label(spark: SparkSession, tables_dir: str, top: int = 10,
                               floor: float = 0.1) -> DataFrame:
    """Ten terms with the highest mean TF-IDF weight among comments carrying each label.

    Weights under ``floor`` count as zero; the mean divides by every
    comment with the label, also those without tokens.
    """
    df = comments(spark, tables_dir)
    weights = tfidf(df).select("comment_id", "term",
                               F.when(F.col("weight") < floor, 0.0).otherwise(F.col("weight")).alias("w"))
    labels = label_rows(df)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sums = weights.join(labels, "comment_id").groupBy("label", "term").agg(F.sum("w").alias("s"))
    means = sums.join(F.broadcast(sizes), "label").select("label", "term", (F.col("s") / F.col("n")).alias("mean_weight"))
    order = Window.partitionBy("label").orderBy(F.desc("mean_weight"), F.asc("term"))
    ranked = means.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("label", F.col("rank").cast("int"), "term", "mean_weight")


def comment_term_log_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed log ratio of term presence in toxic versus other labelled comments."""
    df = comments(spark, tables_dir)
    vocab = vocabulary(df).select("term")
    labelled = df.filter(F.col("toxic").isNotNull())
    present = comment_tokens(labelled).select("comment_id", "term").distinct()
    flags = present.join(labelled.select("comment_id", "toxic"), "comment_id")
    hits = flags.groupBy("term").agg(F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("_p"),
                                     F.sum(F.when(F.col("toxic") == 0, 1).otherwise(0)).alias("_q"))
    counts = vocab.join(hits, "term", "left").select(
        "term", (F.coalesce("_p", F.lit(0)) + 1).cast("long").alias("p"),
        (F.coalesce("_q", F.lit(0)) + 1).cast("long").alias("q"))
    totals = counts.agg(F.sum("p").alias("sp"), F.sum("q").alias("sq"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "term", "p", "q", F.log((F.col("p") / F.col("sp")) / (F.col("q") / F.col("sq"))).alias("r"))


def comment_label_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phi coefficient and Yates-corrected chi-square for every pair of labels.

    One pass over the comments computes every 2x2 table at once.
    """
    df = comments(spark, tables_dir).na.drop(subset=COMMENT_LABELS)
    pairs = [(a, b) for a in sorted(COMMENT_LABELS) for b in sorted(COMMENT_LABELS) if a < b]
    sums = df.agg(F.count(F.lit(1)).alias("n"), *[F.sum(lab).alias(f"s_{lab}") for lab in COMMENT_LABELS],
                  *[F.sum(F.col(a) * F.col(b)).alias(f"p_{a}__{b}") for a, b in pairs])
    rows = F.array(*[F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                              F.col(f"p_{a}__{b}").alias("n11"), F.col(f"s_{a}").alias("na"),
                              F.col(f"s_{b}").alias("nb")) for a, b in pairs])
    t = sums.select("n", F.inline(rows))
    n, n11 = F.col("n").cast("double"), F.col("n11").cast("double")
    n10, n01 = F.col("na") - F.col("n11"), F.col("nb") - F.col("n11")
    n00 = n - n11 - n10 - n01
    r1, r0, c1, c0 = F.col("na"), n - F.col("na"), F.col("nb"), n - F.col("nb")
    margins = r1 * r0 * c1 * c0
    det = n11 * n00 - n10 * n01
    diff = F.abs(det) / n
    corrected = F.greatest(diff - 0.5, F.lit(0.0))
    inv_expected = n * (1 / (r1 * c1) + 1 / (r1 * c0) + 1 / (r0 * c1) + 1 / (r0 * c0))
    return t.select("label_a", "label_b", F.col("n11").cast("long").alias("n11"),
                    F.when(margins > 0, det / F.sqrt(margins)).alias("phi"),
                    F.when(margins > 0, corrected * corrected * inv_expected).alias("chi2"))


def comment_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment whose cleaned text is shared with another comment."""
    keyed = with_clean_text(comments(spark, tables_dir)).filter(F.col("clean_text") != "")
    groups = keyed.groupBy("clean_text").agg(F.count(F.lit(1)).alias("group_size"), F.min("comment_id").alias("first_id"))
    return keyed.join(groups.filter(F.col("group_size") >= 2), "clean_text").select("comment_id", "group_size", "first_id")


def comment_sequences(spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Vocabulary ids of each comment's tokens, first ``length`` kept, left-padded with 0."""
    df = comments(spark, tables_dir)
    vocab = vocabulary(df).select("term", "id")
    ids = comment_tokens(df).join(vocab, "term").groupBy("comment_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_seq"))
    seqs = df.select("comment_id").join(ids, "comment_id", "left").select(
        "comment_id", F.coalesce(F.transform("_seq", lambda s: s["id"]), F.array().cast("array<int>")).alias("_ids"))
    head = F.slice("_ids", 1, length)
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length) - F.size(head)), head)
    return seqs.select("comment_id", padded.alias("ids"), F.size("_ids").cast("int").alias("length"))
