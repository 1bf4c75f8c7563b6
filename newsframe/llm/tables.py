"""Reading, storing and scanning tables for the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.textarrays import SLICE_BYTES, Texts, slices
from newsframe.operators.common import limit_batches, widen
from newsframe.session import fresh_workspace

# For each open block of :func:`temporary_tables`, the folders written in it.
_temporary: list[list[str]] = []


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint location and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = fresh_workspace(df.sparkSession, "llm", name)
    df.write.parquet(path)
    if _temporary:
        _temporary[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables that grow with the corpus, without broadcasting either.

    Spark would broadcast tables up to its size limit, and the driver holds each of them
    several times over; a plan with many such joins fills its memory.
    """
    return left.join(right.hint("merge"), on, how)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Tables that :func:`stored` writes in this block are deleted at its end, except the last.

    The function it gives does so earlier, once the last table needs none of the others.
    """
    written: list[str] = []

    def delete_earlier(keep: int = 1) -> None:
        while len(written) > keep:
            folder = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    _temporary.append(written)
    try:
        yield delete_earlier
    except BaseException:
        delete_earlier(0)
        raise
    finally:
        _temporary.remove(written)
        delete_earlier()


def set_aside(df: DataFrame, used: list[str], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``operate`` returns of ``df``, with the columns of ``df`` unchanged.

    ``operate`` sees only the columns ``used`` by their names, so whatever it computes
    can't replace a column of ``df``.
    """
    names = {c: c if c in used else f"_own{k}" for k, c in enumerate(df.columns)}
    renamed = df.toDF(*names.values())
    return operate(renamed).select(*[F.col(new).alias(c) for c, new in names.items()])


def shared(spark: SparkSession, make: Callable, *parts) -> Callable:
    """Broadcast ``parts``, plain data of bounded size; the result gives ``make(*parts)``.

    A worker makes the object once and keeps it for its later tasks.
    """
    sent = spark.sparkContext.broadcast({"parts": parts})

    def get():
        held = sent.value
        if "made" not in held:
            held["made"] = make(*held.pop("parts"))
        return held["made"]

    return get


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns named like ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def map_batches(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` for tables with long texts, whose column names may hold dots.

    Columns go by position.
    """
    limit_batches(df.sparkSession)
    return df.toDF(*[f"c{k}" for k in range(len(df.columns))]).mapInArrow(run, schema)


def scan_texts(df: DataFrame, compute: Callable[[], Callable[[Texts], list]], fields: str,
               text_col: str = "text", keep_text: bool = True, slice_bytes: int = SLICE_BYTES,
               spread: bool = True) -> DataFrame:
    """Append columns computed from each text, a slice of the texts at a time.

    ``compute`` is called once per task and returns the function that maps a
    slice to one array per new column; ``fields`` declares them.  New columns
    replace existing ones of the same name.  The scan is one narrow stage; ``spread``
    deals out a table that is stored in few partitions, and is for plain scans only,
    since counting the partitions of a join would run it.
    """
    new = df.sparkSession.createDataFrame([], fields).schema
    source = without(df.withColumn("_text", F.col(text_col)), new.names)
    kept = [c for c in source.columns if c != "_text" and (keep_text or c != text_col)]
    source = source.select(*[F.col(f"`{c}`") for c in kept], "_text")
    source = widen(source) if spread else source
    schema = source.select(*[F.col(f"`{c}`") for c in kept]).schema
    for field in new:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = compute()
        for batch in batches:
            for first, end, texts in slices(batch.column(len(kept)), slice_bytes):
                part = batch.slice(first, end - first)
                made = [x if isinstance(x, pa.Array) else pa.array(np.asarray(x)) for x in each(texts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *made], names=[*kept, *new.names])

    return map_batches(source, run, schema)
