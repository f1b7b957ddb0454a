"""Packing of tokenised documents into sequences of a fixed length.

Texts become token ids with an end id each; only those longer than a sequence are
cut.  How pieces combine depends on their lengths alone, so the plan is made from
the number of pieces of each length, a table of fixed size.  For each sequence the
longest piece left is taken, and a subset-sum over the other lengths, kept as the
bits of one integer, finds the fullest combination with it.  That combination is
repeated while its lengths last, so planning takes no longer on a larger corpus.
Pieces then look up their sequence by their number among the pieces of their length.

Defined results: a null or empty text is an end id alone; repeated rows are packed
one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table
from quarry.llm.words import pieces
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces of one length that one task numbers.
NUMBERED_PIECES = 500_000
#: Encoded words that a Python worker remembers, and the most bytes of ids that each may take.
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 100


class TextEncoder:
    """Token ids of whole text columns, as 32-bit little-endian numbers.

    A tokenizer that drops white space encodes each word by itself, so each
    distinct word is encoded once and remembered.  Others get the whole texts.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(model)
        self.by_word = self._encode(["ab cd\nef"])[0] == b"".join(self._encode(["ab", "cd", "ef"]))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = (e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        return [pack(f"<{len(ids)}I", *ids) for ids in found]

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([words[i] for i in new])):
            found[i] = ids
            if len(ids) <= KNOWN_BYTES and len(self.known) < KNOWN_WORDS:
                self.known[words[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word or not len(texts):
            return self._encode(texts.to_pylist())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        joined = pa.array(ids, pa.binary()).take(words.indices)
        bounds = joined.buffers()[1]
        ends = np.frombuffer(bounds, np.int32)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        data = memoryview(joined.buffers()[2] or b"")
        return [data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def text_encoder(model: str) -> TextEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return TextEncoder(model)


def tokenize_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text",
                    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids`` for each piece of at most ``capacity`` tokens.

    ``ids`` holds 32-bit little-endian numbers; ``start`` counts the document's ids before the piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = pack("<I", end_id)
        for batch in pieces(batches):
            of, starts, cuts = [], [], []
            for row, ids in enumerate(text_encoder(model).encode(batch.column(1))):
                ids += end
                for start in range(0, len(ids) // 4, capacity):
                    of.append(row)
                    starts.append(start)
                    cuts.append(ids[4 * start:4 * (start + capacity)])
            start = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), pc.divide(start, capacity).cast(pa.int32()), start,
                 pa.array([len(c) // 4 for c in cuts], pa.int64()), pa.array(cuts, pa.binary())],
                [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def fullest_combination(room: int, available: list[tuple[int, int]]) -> Counter[int]:
    """Lengths, longest first if several choices are equally full, whose sum comes nearest to ``room``.

    ``available`` holds (length, number of pieces) from long to short.  Bit ``i``
    of ``sums`` says that some of the pieces so far add up to ``i``.
    """
    sums, steps, mask = 1, [], (2 << room) - 1
    for length, count in available:
        for _ in range(min(count, room // length)):
            wider = sums | (sums << length & mask)
            if wider == sums:
                break
            steps.append((length, sums))
            sums = wider
        if sums >> room:
            break
    rest, chosen = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] += 1
            rest -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Iterator[tuple[Counter[int], int]]:
    """Combinations of lengths and how many sequences are filled with each, until no piece is left."""
    left = dict(sorted(counts.items(), reverse=True))
    while left:
        longest = next(iter(left))
        available = [(n, c - (n == longest)) for n, c in left.items() if n <= capacity - longest]
        chosen = fullest_combination(capacity - longest, available) + Counter([longest])
        times = min(left[n] // k for n, k in chosen.items())
        yield chosen, times
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]


def _number_by_length(placed: DataFrame, counts: dict[int, int], order: list[str]) -> DataFrame:
    """Adds ``number``: a piece's place among those of its length, from 0.

    Frequent lengths are spread over several groups, which are numbered in
    parallel and moved on by the sizes of the groups before them.
    """
    spark = placed.sparkSession
    groups = spark.createDataFrame([(n, -(-c // NUMBERED_PIECES)) for n, c in counts.items()], "length long, groups long")
    dealt = placed.join(F.broadcast(groups), "length").withColumn("part", F.pmod(F.xxhash64(*order), "groups")).drop("groups")
    sizes = dealt.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    return dealt.withColumn("within", within).join(F.broadcast(sizes.select("length", "part", before.alias("before"))),
                                                   ["length", "part"]) \
        .withColumn("number", F.col("before") + F.col("within")).drop("part", "before", "within")


def place_pieces(cut: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length``; sequences are filled without gaps.

    ``cut`` is read three times, so it should be a written table; ``order``
    names columns that tell its rows apart.
    """
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    uses, sequences, used = [], 0, Counter()
    for chosen, times in plan_sequences(counts, capacity):
        offset = 0
        for length, each in chosen.items():
            uses.append((length << 44 | used[length], each, sequences, offset))
            used[length] += each * times
            offset += length * each
        sequences += times
    table = np.array(sorted(uses), np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = length.to_numpy() << 44 | number.to_numpy()
        first, each, sequence, offset = table[np.searchsorted(table[:, 0], at, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // each,
                             "offset": offset + (at - first) % each * length.to_numpy()})

    numbered = _number_by_length(cut, counts, order)
    return numbered.withColumn("place", place("length", "number")).select(*cut.columns, "place.*")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``n_tokens`` and the ``ids`` of their pieces in order."""
    held = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), held.alias("held")).select(
        "sequence_id", "n_tokens", F.aggregate("held.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies in sequences of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = tokenize_pieces(read_table(spark, sf_dir, "documents"), model)
    cut = stage_table(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return place_pieces(cut, ["doc_id", "piece", "ids_crc32"])
