"""Fixity audit of archive replicas with hash trees.

A replica is a set of records, each with its file and byte offset.  Records are
hashed, and the hashes of each fixed range of offsets give a leaf; ranges of 16
leaves, then of 16 of those, give the levels above, up to one root per file.
Two replicas are compared from the roots down.  Only below a node that differs
are its children read, so an intact archive costs one comparison per file.

Tree nodes are keyed by offset range, so even a file that holds a third of the
archive is spread over many tasks, and a node lists no more records than fit in
its range.

Defined results: a null record differs from an empty one; a null file or offset
counts as the empty name or offset -1; rows repeated in one replica only are
reported; two empty replicas agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table

#: A leaf covers 2**16 bytes of offsets, and each node 2**4 nodes of the level below.
LEAF_BITS, FANOUT_BITS = 16, 4


def _joint_hash(place: Column, value: Column) -> Column:
    entries = F.collect_list(F.concat(F.lpad(F.hex(place), 16, "0"), F.lit(":"), value))
    return F.sha2(F.array_join(F.sort_array(entries), "\n"), 256)


def record_hashes(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record",
                  record_id: str = "record_id") -> DataFrame:
    body = F.coalesce(F.sha2(F.col(record).cast("binary"), 256), F.lit("none"))
    return records.select(F.coalesce(F.col(file), F.lit("")).alias("file"),
                          F.coalesce(F.col(offset), F.lit(-1)).cast("bigint").alias("offset"),
                          F.col(record_id).alias("record_id"), body.alias("hash"))


def hash_tree(hashed: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of ``file``, ``node`` and ``hash``, from the leaves to the roots."""
    node = F.shiftright("offset", LEAF_BITS).alias("node")
    tree = [stage_table(hashed.groupBy("file", node).agg(_joint_hash(F.col("offset"), F.col("hash")).alias("hash")),
                        "tree-level")]
    for _ in range(levels):
        above = tree[-1].groupBy("file", F.shiftright("node", FANOUT_BITS).alias("up"))
        tree.append(stage_table(above.agg(_joint_hash(F.col("node"), F.col("hash")).alias("hash"))
                                .withColumnRenamed("up", "node"), "tree-level"))
    return tree


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that are not the same in both tables."""
    other = right.withColumnRenamed("hash", "other")
    return left.join(other, ["file", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "node")


def audit_replicas(left: DataFrame, right: DataFrame, **names: str) -> DataFrame:
    """Places where two replicas differ: ``file``, ``offset``, ``record_id`` and ``problem``.

    ``problem`` is ``changed``, ``missing`` (not in ``right``) or ``extra`` (only in
    ``right``).  Column names may be given as for ``record_hashes``.
    """
    hashed = [stage_table(record_hashes(x, **names), "record-hashes") for x in (left, right)]
    furthest = max(x.agg(F.max("offset")).first()[0] or 0 for x in hashed)
    levels = -(-max(0, furthest.bit_length() - LEAF_BITS) // FANOUT_BITS)
    trees = [hash_tree(x, levels) for x in hashed]
    bad = stage_table(_differing(trees[0][-1], trees[1][-1]), "differing-nodes")
    for level in range(levels - 1, -1, -1):
        parents = bad.withColumnRenamed("node", "up")
        below = [t[level].withColumn("up", F.shiftright("node", FANOUT_BITS)).join(parents, ["file", "up"], "left_semi")
                 for t in trees]
        bad = stage_table(_differing(*below), "differing-nodes")
    ranges = bad.withColumnRenamed("node", "leaf")
    found = []
    for side, table in zip(("left", "right"), hashed):
        inside = table.withColumn("leaf", F.shiftright("offset", LEAF_BITS)).join(ranges, ["file", "leaf"], "left_semi")
        found.append(inside.groupBy("file", "offset").agg(
            F.sort_array(F.collect_list("hash")).alias(side), F.min("record_id").alias(f"{side}_id")))
    both = found[0].join(found[1], ["file", "offset"], "full").where(~F.col("left").eqNullSafe(F.col("right")))
    problem = F.when(F.col("left").isNull(), "extra").when(F.col("right").isNull(), "missing").otherwise("changed")
    return both.select("file", "offset", F.coalesce("left_id", "right_id").alias("record_id"), problem.alias("problem"))
