"""Tags of tokens, by hand and by the laws that tagged text keeps."""

from __future__ import annotations

import os

import pytest
import regex

from quarry.plans.comment_tags import comment_entity_tags, tag_tokens


# Made-up comments.
@pytest.mark.parametrize("text,tags", [
    ("see HTTPS://a.b/c now", "O B-link I-link I-link I-link I-link I-link I-link I-link I-link O"),
    ("v1234.5.6.7x", "B-ip I-ip I-ip I-ip I-ip I-ip I-ip"),
    ("[[user:Al\nB]]]", "B-user I-user I-user I-user I-user I-user I-user I-user O"),
    ("1.2.3.4 5.6.7.8", "B-ip I-ip I-ip I-ip I-ip I-ip I-ip B-ip I-ip I-ip I-ip I-ip I-ip I-ip"),
    ("1.2.3.4http://x", "B-ip I-ip I-ip I-ip I-ip I-ip B-link I-link I-link I-link I-link"),
    ("[[User:open ſ", "O O O O O O"), ("", ""), (" 　", "")])
def test_by_hand(text, tags):
    assert " ".join(tag for _, tag in tag_tokens(text)) == tags


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_laws(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = comment_entity_tags(spark, tables).orderBy("comment_id", "pos").toPandas()
    texts = spark.read.parquet(os.path.join(tables, "comments.parquet")).select("comment_id", "comment_text").toPandas()
    bare = {i: regex.sub(r"\p{White_Space}", "", t or "") for i, t in texts.itertuples(index=False)}
    assert got.groupby("comment_id")["token"].agg("".join).to_dict() == {i: t for i, t in bare.items() if t}
    before = got.groupby("comment_id")["tag"].shift(fill_value="O")
    inner = got["tag"].str.startswith("I-")
    assert inner.any() and (before[inner].str[2:] == got["tag"][inner].str[2:]).all()
