"""Removal of repeated passages through a compacted graph of word windows.

Every run of ``window`` words is an edge of a De Bruijn graph over the corpus.
Writing out all edges would multiply the text, so they are compacted first: each
window is filed under its anchor, the run of ``anchor`` words in it with the
smallest hash, and consecutive windows with one anchor form a path.  A path is
one row: its anchor, a hash of its words, and where it stands.

* A path whose words also stand earlier is repeated as a whole.
* An anchor with a single path leads nowhere else, so nothing there repeats.
* An anchor with several paths is a branch.  Only there are paths opened into
  their windows, and each window is compared by itself.

A word goes if it lies in a window that also starts earlier: in a document with
a smaller key, or further up in the same one.  What remains is cut from the
text by these coordinates.

Each task first compares its own rows.  It settles whatever has an earlier copy
among them, and sends at most two paths per anchor on to be compared with other
tasks, so a passage found in a third of all documents overloads no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table
from quarry.llm.words import mix, signed, span_hashes, text_slices, window_hashes
from quarry.sources.tables import read_table

WINDOW_WORDS, ANCHOR_WORDS = 20, 6
#: What is known of a path or window before tasks compare notes.
COMPARE, REPEATED, BRANCH = 0, 1, 2


def anchored_paths(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each path in a word sequence."""
    count = len(words) - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    grams = window_hashes(words, anchor)
    last = window - anchor
    best, place = grams[last:last + count].copy(), np.arange(last, last + count)
    for i in range(last - 1, -1, -1):
        smaller = grams[i:i + count] <= best
        np.copyto(best, grams[i:i + count], where=smaller)
        place[smaller] = np.flatnonzero(smaller) + i
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    lengths = np.diff(np.append(starts, count))
    content = span_hashes(words, starts, starts + lengths + window - 1)
    return best[starts], mix(content + lengths.astype(np.uint64)), starts, lengths


def settle_within(keys: np.ndarray, contents: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What a task knows of its rows: repeated, at a branch, or still to be compared with other tasks."""
    known = np.full(len(keys), COMPARE, np.int8)
    if not len(keys):
        return known
    order = np.lexsort((starts, docs, contents, keys))
    k, c, d, s = keys[order], contents[order], docs[order], starts[order]
    new_key = np.concatenate(([True], k[1:] != k[:-1]))
    new_content = new_key | np.concatenate(([True], c[1:] != c[:-1]))
    first = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
    again = (d != d[first]) | (s != s[first])
    key_starts = np.flatnonzero(new_key)
    key_ends = np.append(key_starts[1:], len(k)) - 1
    group = np.cumsum(new_key) - 1
    middle = (c != c[key_starts[group]]) & (c != c[key_ends[group]])
    known[order] = np.where(again, REPEATED, np.where(middle, BRANCH, COMPARE))
    return known


def _rows(keys: list, contents: list, docs: list, starts: list, lengths: list) -> pa.RecordBatch:
    keys, contents, docs, starts, lengths = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (
        keys, contents, docs, starts, lengths))
    known = settle_within(keys, contents, docs, starts)
    # Settled rows need no comparison; a key of their own spreads them evenly.
    keys = np.where(known == COMPARE, signed(keys), signed(mix((docs + starts).astype(np.uint64))))
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (keys, signed(contents), docs, starts.astype(np.int32), lengths.astype(np.int32), known)],
        ["key", "content", "doc", "start", "length", "known"])


PATHS = "key bigint, content bigint, doc bigint, start int, length int, known tinyint"


def _compare(rows: DataFrame) -> DataFrame:
    """Sets ``known`` for rows that other tasks' rows settle; drops rows that nothing repeats."""
    same = Window.partitionBy("key", "content", "known").orderBy("doc", "start")
    ranked = rows.withColumn("place", F.rank().over(same))
    of_key = Window.partitionBy("key")
    known = F.when(F.col("known") != COMPARE, F.col("known")).when(F.col("place") > 1, REPEATED).when(
        F.min("content").over(of_key) != F.max("content").over(of_key), BRANCH)
    return ranked.select("doc", "start", "length", known.cast("tinyint").alias("known")).where("known is not null")


def _spans(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def _each_span_list(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets, spans = column.offsets.to_numpy(), column.values
    starts, lengths = (spans.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    for a, b, valid in zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist()):
        yield (starts[a:b], lengths[a:b]) if valid else (starts[:0], lengths[:0])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` (remaining words, joined by one space) for every row.

    ``key`` is an integer that names a document; rows that repeat a key are
    taken as copies of one document and get equal results.  A null key stands
    for a document that comes after all others.  Null and empty texts have no
    words; texts shorter than a window stay whole.
    """
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], [], []]
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                words = part.hashes()
                for i, (a, b) in enumerate(zip(part.first[:-1], part.first[1:])):
                    if b - a >= window:
                        anchors, contents, starts, lengths = anchored_paths(words[a:b], window, anchor)
                        for column, x in zip(found, (anchors, contents, np.full(len(starts), ids[part.row + i]),
                                                     starts, lengths)):
                            column.append(x)
            yield _rows(*found)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], [], []]
            ids, spans = batch.column(0).to_numpy(), list(_each_span_list(batch.column(2)))
            for part in text_slices(batch.column(1)):
                words = part.hashes()
                for i, (a, b) in enumerate(zip(part.first[:-1], part.first[1:])):
                    starts, lengths = spans[part.row + i]
                    if len(starts) and b - a >= window:
                        at = np.unique(np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                                       + np.arange(lengths.sum())).astype(np.int64)
                        hashes = window_hashes(words[a:b], window)[at]
                        for column, x in zip(found, (hashes, np.zeros_like(hashes), np.full(len(at), ids[part.row + i]),
                                                     at, np.ones_like(at))):
                            column.append(x)
            yield _rows(*found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for body, (starts, lengths) in zip(batch.column(2), _each_span_list(batch.column(3))):
                words = (body.as_py() or "").encode().split()
                total.append(len(words))
                if len(starts):
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, np.minimum(starts + lengths + window - 1, len(words)), -1)
                    words = list(compress(words, np.cumsum(depth[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], [key, "n_words", "n_removed", "kept_text"])

    own = F.coalesce(F.col(key).cast("bigint"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2))
    source = docs.select(own.alias("doc"), F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    found = stage_table(_compare(source.select("doc", "text").mapInArrow(paths, PATHS)), "repeated-paths")
    opened = source.join(_spans(found.where(F.col("known") == BRANCH)).withColumnRenamed("doc", "of"),
                         F.col("doc") == F.col("of"), "left").select("doc", "text", "spans")
    single = _compare(opened.mapInArrow(windows, PATHS))
    repeated = found.unionByName(single).where(F.col("known") == REPEATED)
    marked = source.join(_spans(repeated).withColumnRenamed("doc", "of"), F.col("doc") == F.col("of"), "left")
    return marked.select("doc", "key", "text", "spans").mapInArrow(
        cut, f"`{key}` bigint, n_words bigint, n_removed bigint, kept_text string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each text of the ``documents`` table without passages of 20 words that stand earlier."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
