"""Importance resampling against a plain version that writes every word run out."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import importance
from quarry.llm.importance import feature_buckets, resample, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lowered)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plainly(docs: list[tuple[int, str | None]], target: list[str | None]) -> dict[int, tuple]:
    source, wanted = Counter(), Counter()
    for _, t in docs:
        source.update(features(t))
    for t in target:
        wanted.update(features(t))
    all_s, all_t = source.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((source[b] + 1) * all_t))) for b in range(10_000)]
    scored, long_enough = {}, []
    for i, t in docs:
        found = features(t)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))
        scored[i] = (len(found), weight, score)
        if len(found) >= 57:  # 20 words, 19 pairs, 18 triples
            long_enough.append((-score, i))
    drawn = {i: n + 1 for n, (_, i) in enumerate(sorted(long_enough)[:5 * len(long_enough) // 100])}
    return {i: (*s, drawn.get(i)) for i, s in scored.items()}


@pytest.mark.parametrize("words", [1, 2, 3, 7, 1000])
def test_slices_lose_no_run(monkeypatch, words):
    monkeypatch.setattr(importance, "SLICE_WORDS", words)
    for text in ("One two, THREE four-five six. Été 7 ça va  x ", "a", "A b", "", "  .", None, "ß" * 50):
        found = [b for part in feature_buckets(text) for b in part.tolist()]
        assert sorted(found) == sorted(features(text))


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table_matches_the_plain_version(spark, request, monkeypatch, table):
    monkeypatch.setattr(importance, "RANKED_ROWS", 150)
    folder = request.getfixturevalue(table)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = resampled_documents(spark, folder).collect()
    assert len(got) == len(docs) and {r[0]: tuple(r[1:]) for r in got} == plainly(docs, target)


def test_odd_rows(spark):
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(i, words, 1, "x") for i in range(60)] + [(5, words, 2, None), (None, words, 3, None), (70, None, 4, None), (71, "", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rank int, part string")
    target = spark.createDataFrame([(words,), (None,)], "text string")
    got = resample(docs, target).collect()
    assert len(got) == 64 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert all(r.weight == r.n_features == 0 and r["rank"] is None for r in got if r.doc_id in (70, 71))
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == 64
