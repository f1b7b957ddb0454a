"""Base phrases against a word-by-word search, and how rules settle overlaps."""

from __future__ import annotations

import re

import pytest

from quarry.llm.license_rules import PASSAGES, build_rules
from quarry.llm.license_scan import PHRASES, document_licenses, scan_licenses, scan_text

RULES = build_rules()


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_plain_phrases():
    for text in (None, "", "MIT License", "cc by cc by, CC-BY", "é MIT\nlicense apache licenses", "submit license",
                 "The GNU General Public License; apache LICENSE mit license mit license"):
        assert scan_text(text, RULES)[:5] == plain(text), text


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
    ("SPDX-License-Identifier: CC-BY-NC-4.0", "cc-by,cc-by-nc-4.0"),
    ("released under the terms of the MPL", "mpl"),
    ("under the GNU Affero General Public License", "agpl-3.0"),
    ("nothing of the kind", ""),
])
def test_stronger_rules_win(text, labels):
    assert scan_text(text, RULES)[5] == labels


def test_every_rule_is_reachable():
    assert len(RULES) > 200 and all(r.keyword for r in RULES)


def test_shortened_notices_are_found():
    assert all(keyword in passage for _, keyword, passage in PASSAGES)
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    assert scan_text(text, RULES)[5] == "mit"


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_licenses(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == plain(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan_licenses(spark.createDataFrame([], "doc_id string, text string, score int")).count() == 0
