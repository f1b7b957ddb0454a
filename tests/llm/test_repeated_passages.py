"""Removed words against a search of all windows in reading order."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm.repeated_passages import document_repeats, remove_repeats


def plain(texts, width):
    """(words, removed, kept words) per document; a window counts as repeated if it was seen before."""
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                gone[k:k + width] = [True] * width
            seen.add(window)
        kept = [w for w, g in zip(words, gone) if not g]
        out[i] = (len(words), sum(gone), b" ".join(kept).decode())
    return out


@pytest.mark.parametrize("seed, width, anchor, parts", [(1, 20, 6, 5), (2, 6, 3, 3), (3, 4, 4, 1), (4, 8, 2, 7)])
def test_random_passages(spark, seed, width, anchor, parts):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(pick.choice([5, 40, 400]))]
    passages = [[pick.choice(vocabulary) for _ in range(pick.randint(2, 3 * width))] for _ in range(12)]
    texts = {1: None, 2: "", 3: " \n", 4: "a b"}
    for i in range(10, 160):
        body = []
        for _ in range(pick.randint(0, 6)):
            body += pick.choice(passages) if pick.random() < 0.6 else pick.choices(vocabulary, k=pick.randint(1, 40))
        texts[i] = " \n".join(body)
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(parts)
    rows = remove_repeats(docs, window=width, anchor=anchor).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == plain(texts, width)


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_repeats(spark, folder).collect()
    assert len(rows) == len(texts)
    for i, (n, removed, kept) in plain(texts, 20).items():
        texts[i] = (n, removed, hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r[1:]) for r in rows} == texts


def test_repeated_and_missing_keys(spark):
    long = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, "x y"), (None, None)], "doc_id bigint, text string")
    rows = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [
        (0, 0, 0), (0, 2, 0), (0, 30, 30), (1, 30, 0), (1, 30, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
