"""Tables written to the shared scratch folder, to cut lineage between steps."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import output_dir

#: Folders written since the innermost ``stage_result`` began; None outside of one.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)
BROADCAST_BYTES = 64 << 20


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet below the shared checkpoint folder and rereads it.

    Later steps read finished files, so the loss of an executor repeats no
    earlier step, and each reader loads only the columns it needs.
    """
    spark = df.sparkSession
    path = output_dir(spark, label)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stages what ``make`` returns, then deletes the tables that were staged on the way to it.

    No table that ``make`` staged may be used after it, except through its result.
    """
    outer, inner = _written.get(), []
    _written.set(inner)
    try:
        result = stage_table(make(), label)
    finally:
        _written.set(outer)
    *passed, last = inner
    for path in passed:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if outer is not None:
        outer.append(last)
    return result


def _bytes(column: str, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, T.ArrayType):
        return 8 * F.greatest(F.size(column), F.lit(0))
    return F.lit(8)


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Marks a staged table of plain columns or lists of numbers for broadcast if it takes at most ``limit`` bytes.

    A row counts for its values and 32 bytes besides.  A larger table is joined
    by a shuffle as usual.
    """
    row = sum((_bytes(f"`{f.name}`", f.dataType) for f in table.schema), F.lit(32)).cast("long")
    return F.broadcast(table) if (table.agg(F.sum(row)).first()[0] or 0) <= limit else table


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, wherever Spark moves the expression."""
    return F.transform(F.array(value), use)[0]
