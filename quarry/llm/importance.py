"""Importance resampling of documents towards a target text collection.

Each text is described by hashed runs of one to three words.  A bucket's gain is
the logarithm of how much more frequent its features are in the target than in
the documents; a document's weight is the sum over its features.  Adding Gumbel
noise to the weights and taking the highest scores draws without replacement,
with chances in proportion to the weights' exponentials.

A table of 256 bytes lowers capitals and blanks separators in the UTF-8 text,
``bytes.split`` yields the words, and the checksum of a run is carried on from
that of the run one word shorter, so no run is ever written out.

Defined results: a null or empty text has no features and a weight of 0; equal
scores are ordered by key; repeated rows are drawn one by one; long texts are
read in slices; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table
from quarry.llm.words import pieces
from quarry.sources.tables import read_table

HASH_BUCKETS = 10_000
#: Letters, digits and every byte of a non-ASCII character form words; capitals are lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Words of one text that are handled at once.
SLICE_WORDS = 200_000
#: Rows that one task ranks.
RANKED_ROWS = 1_000_000


def feature_buckets(text: str | None, buckets: int = HASH_BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three words, the single words of each slice first."""
    rest = (text or "").encode().translate(WORD_BYTES)
    last: list[int] = []
    last_two: list[int] = []
    while rest:
        words = rest.split(None, SLICE_WORDS)
        rest = words.pop() if len(words) > SLICE_WORDS else b""
        if not words:
            return
        ones = list(map(crc32, words))
        spaced = [b" " + w for w in words]
        twos = list(map(crc32, spaced[1 - len(last):], last + ones))
        threes = list(map(crc32, spaced[2 - len(last) - len(last_two):], last_two + twos))
        yield np.array(ones + twos + threes, np.uint32) % buckets
        last, last_two = ones[-1:], (last_two + twos)[-1:]


def count_features(texts: DataFrame, text: str, buckets: int = HASH_BUCKETS) -> np.ndarray:
    """Features per bucket over all rows; every task sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in feature_buckets(value.as_py(), buckets):
                    held.update(part.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array(list(held.values()), pa.int64())], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counts = texts.select(text).mapInArrow(count, "bucket int, n bigint")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * s_all / ((float(s) + 1) * t_all)))
                     for s, t in zip(source, target)], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` for every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for value in batch.column(1):
                features = weight = 0
                for part in feature_buckets(value.as_py(), len(gains)):
                    features += len(part)
                    weight += int(gains[part].sum())
                # Words and features: 0 and 0, 1 and 1, 2 and 3, 3 and 6, then three more for each word.
                rows.append((features // 3 + 1 if features > 1 else features, features, weight))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             [key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(weigh, f"`{key}` {kind}, n_words bigint, n_features bigint, weight bigint")


def rank_highest(scored: DataFrame, key: str, eligible: str, percent: int) -> DataFrame:
    """Adds ``rank`` to the highest ``percent`` of the rows that meet ``eligible``; null for all others.

    Rows are dealt out in order of their score, ranked within each part, and
    moved on by the sizes of the parts before it.
    """
    total = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(eligible)).alias("eligible")).first()
    order = [F.desc(F.expr(eligible)), F.desc("score"), F.asc(key)]
    dealt = stage_table(scored.repartitionByRange(-(-total["n"] // RANKED_ROWS) or 1, *order)
                        .withColumn("part", F.spark_partition_id()), "scores-in-order")
    sizes = dealt.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    placed = dealt.withColumn("within", F.row_number().over(Window.partitionBy("part").orderBy(*order))) \
        .join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    rank = F.col("before") + F.col("within")
    return placed.select(*scored.columns, F.when(rank <= percent * total["eligible"] // 100, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and draw of every document; ``rank`` numbers those drawn and is null for the others.

    ``percent`` of the documents with ``min_words`` or more are drawn.  The noise
    comes from the seed and the key, so reruns draw the same documents.
    """
    gains = bucket_gains(count_features(docs, text), count_features(target, target_text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stage_table(weigh_texts(docs, gains, key, text).withColumn("score", F.col("weight") + noise), "text-scores")
    return rank_highest(scored, key, f"n_words >= {min_words}", percent)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five percent of the ``documents`` table, drawn to resemble the ``benchmark`` table."""
    drawn = resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
