"""Training data for an entity tagger: every token of a comment with the tag of its entity."""

from __future__ import annotations

import os

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.comments import comments
from quarry.session import output_dir
from quarry.sources.sinks import write_parquet

# Only the case of a-z is free, so letters are spelled out instead of ignoring case, which takes in others.
ENTITIES = {
    "link": r"[Hh][Tt][Tt][Pp][Ss]?://[^\p{White_Space}]*",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "user": r"\[\[[Uu][Ss][Ee][Rr]:(?s:.*?)\]\]",
}
ENTITY = regex.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in ENTITIES.items()))
#: A run of letters and digits, or any other character that is not white space.
TOKEN = regex.compile(r"[\p{L}\p{Nd}]+|[^\p{White_Space}]")


def tag_tokens(text: str) -> list[tuple[str, str]]:
    """Tokens of ``text`` with their tags; a token that touches several entities belongs to the last one."""
    found = [(m.start(), m.end(), m.lastgroup) for m in ENTITY.finditer(text)]
    tagged, at, before = [], 0, None
    for token in TOKEN.finditer(text):
        while at + 1 < len(found) and found[at + 1][0] < token.end():
            at += 1
        inside = at < len(found) and found[at][0] < token.end() and token.start() < found[at][1]
        tagged.append((token[0], f"{'I' if before == at else 'B'}-{found[at][2]}" if inside else "O"))
        before = at if inside else None
    return tagged


def tagged_tokens(df: DataFrame) -> DataFrame:
    """``comment_id``, ``pos`` (from 1), ``token`` and ``tag``; a text without tokens has no rows."""
    @F.pandas_udf("array<struct<token:string,tag:string>>")
    def tag(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"token": a, "tag": b} for a, b in tag_tokens(text or "")])

    return df.select("comment_id", F.posexplode(tag("comment_text")).alias("pos", "of")).select(
        "comment_id", (F.col("pos") + 1).alias("pos"), "of.token", "of.tag")


def comment_entity_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, addresses and user tags of all comments as tagged tokens, written as a training table."""
    return write_parquet(tagged_tokens(comments(spark, tables_dir)),
                         os.path.join(output_dir(spark, "comment_entity_tags"), "tokens"))
