"""Exact nearest-neighbour search over a table of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Vectors compared with all queries at once.
BLOCK_ROWS = 1000


def nearest_vectors(vectors: DataFrame, queries: dict[int, list[float]], k: int, key: str = "vec_id",
                    column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``key`` and the squared ``distance``.

    The queries, a small given set, go to every task.  A task compares blocks of its
    vectors with them and keeps the ``k`` best so far, so it sends on no more than
    ``k`` rows per query however many vectors it reads.  Ties go to the smaller key;
    vectors of another length or with a null element are not compared.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {q: [] for q in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                keys, rows = (batch.column(i).slice(at, BLOCK_ROWS).to_numpy(zero_copy_only=False) for i in (0, 1))
                for width in {len(v) for v in queries.values()}:
                    same = np.array([r is not None and len(r) == width for r in rows], bool)
                    if not same.any():
                        continue
                    ids, block = keys[same], np.stack(rows[same]).astype(np.float64)
                    for q, vector in queries.items():
                        if len(vector) == width:
                            distances = np.square(block - np.array(vector, np.float64)).sum(axis=1)
                            near = np.lexsort((ids, distances))[:k + 1]
                            found = [(float(distances[i]), int(ids[i])) for i in near if ids[i] != q]
                            best[q] = heapq.nsmallest(k, best[q] + found)
        rows = [(q, i, d) for q, found in best.items() for d, i in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                         ["query_id", key, "distance"])

    whole = vectors.where(F.forall(column, lambda x: x.isNotNull())).select(key, column)
    found = whole.mapInArrow(search, f"query_id bigint, `{key}` bigint, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "distance")


def embedding_search(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` nearest neighbours of each label's vector with the smallest id, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").where("embedding is not null")
    leads = vectors.where("label is not null").groupBy("label").agg(F.min_by(F.struct("vec_id", "embedding"), "vec_id").alias("lead")).collect()
    whole = {r["lead"]["vec_id"]: r["lead"]["embedding"] for r in leads if None not in r["lead"]["embedding"]}
    labels = spark.createDataFrame([(r["lead"]["vec_id"], r["label"]) for r in leads], "query_id long, query_label int")
    found = nearest_vectors(vectors, whole, k).join(F.broadcast(labels), "query_id")
    return found.join(vectors.select("vec_id", "label"), "vec_id").select(
        "query_id", "query_label", "rank", "vec_id", "label", "distance")


EMBEDDING_SEARCH_SQL = """WITH v AS (SELECT * FROM embeddings WHERE embedding IS NOT NULL),
q AS (SELECT label AS query_label, min(vec_id) AS query_id FROM v WHERE label IS NOT NULL GROUP BY 1),
pairs AS (SELECT query_id, query_label, v.vec_id, v.label, list_sum(list_transform(list_zip(v.embedding, l.embedding),
              lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2)) AS distance
          FROM q JOIN v l ON l.vec_id = query_id JOIN v ON v.vec_id <> query_id)
SELECT query_id, query_label, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS INTEGER) AS rank,
       vec_id, label, distance FROM pairs QUALIFY rank <= 100"""
