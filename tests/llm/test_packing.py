"""Packing: whole texts come back from the sequences, and sequences are as few as can be."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.packing import fullest_combination, join_sequences, packed_documents, place_pieces, plan_sequences, tokenize_pieces

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_fullest_combination_matches_all_combinations():
    pick = random.Random(3)
    for _ in range(200):
        counts = sorted({pick.randint(1, 15): pick.randint(0, 3) for _ in range(4)}.items(), reverse=True)
        room = pick.randint(0, 40)
        chosen = fullest_combination(room, counts)
        best = max(s for s in (sum(k * n for k, (n, _) in zip(ks, counts)) for ks in product(*[range(c + 1) for _, c in counts]))
                   if s <= room)
        assert sum(n * k for n, k in chosen.items()) == best and all(k <= dict(counts)[n] for n, k in chosen.items())


def test_plan_uses_every_piece_once():
    pick = random.Random(4)
    counts = Counter(min(4096, int(pick.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000))
    used, sequences = Counter(), 0
    for chosen, times in plan_sequences(counts):
        assert sum(n * k for n, k in chosen.items()) <= 4096
        used.update({n: k * times for n, k in chosen.items()})
        sequences += times
    assert used == counts and sequences <= -(-sum(n * c for n, c in counts.items()) // 4096) + 1


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_texts_come_back(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "NUMBERED_PIECES", 3)
    odd = ["", None, "  \n ", "One two\tthree\r\nfour's <|endoftext|> été ΟΔΟΣ ok", "same", "same", "x" * 3000, "a b " * 900]
    rows = [(i, t, "x") for i, t in enumerate(odd * 3)] + [(0, "", "y"), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string")
    placed = place_pieces(tokenize_pieces(docs, model(name), capacity=100), ["doc_id", "piece", "ids"], 100)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(placed).collect()}
    texts = {}
    for r in sorted(placed.collect(), key=lambda r: r.start):
        assert r.length <= 100 and np.frombuffer(r.ids, "<u4").tolist() == sequences[r.sequence_id][r.offset:r.offset + r.length]
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    plain = Tokenizer.from_file(model(name))
    ids = lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    assert texts == {i: ids(t) for i, t, _ in rows[1:]} | {0: [1, 1]}
    assert all(0 < len(s) <= 100 for s in sequences.values())
    assert place_pieces(tokenize_pieces(docs.limit(0), model(name)), ["doc_id"]).count() == 0


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    plain = Tokenizer.from_file(model(WORDS))
    expected, tokens = set(), 0
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        tokens += len(ids)
        expected |= {(r.doc_id, k, s, len(ids[s:s + 4096]), zlib.crc32(np.array(ids[s:s + 4096], "<u4").tobytes()))
                     for k, s in enumerate(range(0, len(ids), 4096))}
    got = packed_documents(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r[:5]) for r in got} == expected
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) <= -(-tokens // 4096) + 1
