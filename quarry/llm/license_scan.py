"""Licence scan: ordered signature rules behind a keyword test.

A rule's pattern runs only where its keyword occurs.  Detections are then
settled by priority: one that lies inside the interval of a detection with a
higher priority, or of a longer one with the same, is dropped.  Four plain
phrases are always reported.

Defined results: a null or empty text has no words, no labels and a score of 0;
rows are judged one by one, so repeats get equal results.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.license_rules import Rule, build_rules
from quarry.sources.tables import read_table

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PHRASE_CONFIDENCE = 0.5
#: Letters, digits and every byte of a non-ASCII character form words; capitals are lowered.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, n_detections long")


def _phrase_starts(text: str, phrase: str) -> Iterator[int]:
    """Word numbers at which the phrase stands; ``text`` has a blank before and after each word."""
    at, word, seen = text.find(f" {phrase} "), 0, 0
    while at >= 0:
        word += text.count(" ", seen, at)
        seen = at
        yield word
        at = text.find(f" {phrase} ", at + 1)


def detect(text: str, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections that no stronger one contains, as (start, end, rule)."""
    present: dict[str, bool] = {}
    found = []
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in text
        if present[rule.keyword]:
            found += [(*m.span(), rule) for m in rule.pattern.finditer(text)]
    found.sort(key=lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label))
    kept: list[tuple[int, int, Rule]] = []
    # Of the kept intervals those that lie in no other, so that starts and ends both rise.
    starts: list[int] = []
    ends: list[int] = []
    for start, end, rule in found:
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, rule))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return kept


def scan_text(text: str | None, rules: list[Rule]) -> tuple:
    """The columns of ``RESULT`` for one text."""
    words = (text or "").encode().translate(_WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        places = list(_phrase_starts(joined, phrase))
        starts += places
        base |= {label} if places else set()
    kept = detect(joined, rules)
    labels = base | {rule.label for _, _, rule in kept}
    score = max([rule.confidence for _, _, rule in kept] + [PHRASE_CONFIDENCE] * bool(base), default=0.0)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, len(kept))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the scan's columns for every row of ``docs``."""
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {RESULT}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = build_rules()
        for batch in batches:
            rows = [scan_text(t.as_py(), rules) for t in batch.column(1)]
            columns = list(zip(*rows)) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], [key, *names])

    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    names, kinds = zip(*[(n, types[k]) for n, k in (x.split() for x in RESULT.split(", "))])
    return docs.select(key, text).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document of the ``documents`` table."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
