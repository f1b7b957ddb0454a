"""Replica audits, token file scans and line templates on rows built here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.fixity import audit_replicas
from quarry.llm.line_templates import TemplateRules, document_lines, drop_recurring_lines
from quarry.llm.token_scan import scan_token_files

RECORDS = "file string, offset bigint, record string, record_id bigint, hash string"


def test_audit_finds_every_made_up_corruption(spark):
    rows = [(f"f{i % 3}", 1000 * i, f"record {i}", i, "x") for i in range(3000)] + [(None, None, None, -1, None)]
    damaged = {5: None, 900: "rec0rd 900", 2999: ""}
    other = [(f, o, damaged.get(i, r), i, h) for f, o, r, i, h in rows if i != 77] + [("new", 3, "x", 4000, None)]
    left, right = (spark.createDataFrame(x, RECORDS) for x in (rows, other))
    found = {(r.record_id, r.file, r.offset, r.problem) for r in audit_replicas(left, right).collect()}
    assert found == {(i, f"f{i % 3}", 1000 * i, "changed") for i in damaged} | {
        (77, "f2", 77000, "missing"), (4000, "new", 3, "extra")}
    assert audit_replicas(left, left).count() == 0
    assert audit_replicas(left.limit(0), left.limit(0)).count() == 0
    assert audit_replicas(left, left.union(left.where("record_id = 8"))).count() == 1


@pytest.mark.parametrize("block", [1, 7, 64, 10_000])
def test_token_scan_matches_a_split(spark, tmp_path, block):
    pick = random.Random(block)
    expected = set()
    for name in ("a", "b", "c", "empty"):
        tokens = [] if name == "empty" else [pick.choice([2, 9, 300, 40_000]) if pick.random() < .3 else 5 for _ in range(400)]
        np.array(tokens, "uint16").tofile(tmp_path / f"{name}.bin")
        number, start = 0, 0
        for i, t in enumerate(tokens):
            if t == 2:
                expected.add((f"{name}.bin", number, start, i - start, True))
                number, start = number + 1, i + 1
        if start < len(tokens):
            expected.add((f"{name}.bin", number, start, len(tokens) - start, False))
    rows = scan_token_files(spark, str(tmp_path), 2, block_tokens=block).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_templates_drop_lines_with_variable_fields(spark):
    names = [chr(97 + i // 6) + chr(97 + i % 6) for i in range(36)]
    rows = [(i, f"Own text number {i} of a kind\nPosted by user{i * 37} on day {i} in the main forum\n\nok\n{names[i]} met {names[-i]} once",
             None) for i in range(30)]
    rows += [(40, None, "x"), (41, "", "x"), (42, "Posted by nobody else", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines string")
    got = {r.row.doc_id: r for r in drop_recurring_lines(docs, rules=TemplateRules(min_documents=5, depth=2)).collect()}
    assert len(got) == 33
    for i in range(30):
        assert got[i].kept_text.split("\n") == ["", f"{names[i]} met {names[-i]} once"] and got[i].n_dropped == 3
    assert [got[i].kept_text for i in (40, 41, 42)] == ["", "", "Posted by nobody else"]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [50, 500, 5000])
def test_fields_stay_variable_in_a_large_corpus(spark, size):
    # Made-up page footers, next to a rarer one that begins with the same words.
    own = [str(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(size)]
    rows = [(i, f"{own[i]} is a text of its own\nThis page was last edited by name{'abcdefghij'[i % 10]}{'vwxyz'[i // 10 % 5]} on a "
                f"{'mtwhfsu'[i % 7]}-day in the month of {'abcdefghijkl'[i % 12]}") for i in range(size)]
    rows += [(size + i, f"This page was last printed for {'abcdefghijklmnop'[i]} at the desk of our town library today")
             for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.row.doc_id: r.kept_text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: t.split("\n")[0] if i < size else "" for i, t in rows}


def test_short_lines_recur_too(spark):
    own = "abcdefghijklmnopqrst"
    rows = [(i, f"Read more\n{own[i]}\nMenu\n \n{100 + i}\n7.5\nPage {i}\n{own[i]} more") for i in range(20)]
    docs = spark.createDataFrame([*rows, (20, "Read\nmore\nMenu more")], "doc_id bigint, text string")
    got = {r.row.doc_id: r.kept_text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: f"{own[i]}\n \n{100 + i}\n{own[i]} more" for i in range(20)} | {20: "Read\nmore\nMenu more"}


def without_templates(texts: list[str | None], fewest: int = 10) -> list[str]:
    """The rule for recurring lines, one line after the other."""
    def words(line: str) -> tuple:
        line = line.strip(" \t\n\v\f\r")
        letters = any(c.isalpha() for c in line)
        return tuple(re.split("[ \t-\r]+", re.sub("[0-9]+", "0", line))) if letters else (line,)

    holders, common, found = Counter(), Counter(), defaultdict(set)
    for t in texts:
        holders.update(set((t or "").split("\n")))
    split = {line: words(line) for line in holders}
    leaf = {line: (len(w), *w[:3]) for line, w in split.items() if w != ("",)}
    for line in leaf:
        common.update({(leaf[line], i, w): holders[line] for i, w in enumerate(split[line])})

    def templates(line: str) -> set:
        levels = {i: math.floor(math.log2(n / fewest)) for i, w in enumerate(split[line]) if (n := common[leaf[line], i, w]) >= fewest}
        made = {tuple((i, split[line][i]) for i, v in levels.items() if v >= level) for level in levels.values()}
        return {(leaf[line], t) for t in made if 100 * len(t) >= 60 * len(split[line])}

    of = {line: templates(line) for line in leaf}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            for template in of.get(line, ()):
                found[template].add(i)
    return ["\n".join(x for x in (t or "").split("\n") if all(len(found[m]) < fewest for m in of.get(x, ()))) for t in texts]


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table_matches_the_plain_rule(spark, request, table):
    docs = spark.read.parquet(f"{request.getfixturevalue(table)}/documents.parquet")
    got = [(r.row.text, r.kept_text) for r in drop_recurring_lines(docs).collect()]
    kept = without_templates([t for t, _ in got])
    assert len(got) == docs.count() and [k for _, k in got] == kept and any(k != (t or "") for t, k in got)


def test_numbers_and_lines_of_a_single_document_stay(spark):
    # Made-up tables of numbers, a price list within one text, and one row that all texts share.
    pick = random.Random(8)
    row = lambda: f"{pick.randint(10_000, 99_999)} {pick.randint(100, 999)} 0.{pick.randint(100, 999)}"
    texts = ["\n".join([*(row() for _ in range(5)), "100 200 0.5"]) for _ in range(30)]
    texts.append("\n".join(f"The price of green tea in {chr(97 + i) * 3}" for i in range(12)))
    texts += [f"The cost of black tea in {chr(97 + i) * 4}\nThe cost of black tea in {chr(97 + i) * 5}" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.row.doc_id: r.kept_text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: t.removesuffix("\n100 200 0.5") for i, t in enumerate(texts)}
    assert [got[i] for i in range(len(texts))] == without_templates(texts)


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_lines_found_in_many_documents_go(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    holders = {}
    for i, t in texts:
        for line in set((t or "").split("\n")):
            if line.split():
                holders.setdefault(line, set()).add(i)
    common = {line for line, ids in holders.items() if len(ids) >= 10}
    rows = {r.doc_id: r for r in document_lines(spark, folder).collect()}
    assert len(rows) == len(texts) and common
    for i, t in texts:
        lines = (t or "").split("\n") if t is not None else []
        assert rows[i].n_lines == len(lines) and rows[i].n_dropped >= sum(x in common for x in lines)
    assert sum(r.n_dropped for r in rows.values()) < 0.2 * sum(r.n_lines for r in rows.values())
