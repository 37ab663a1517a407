"""Reading corpus tables and staging intermediate results on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.store import storage_root

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Text that a Python worker handles at a time.
BATCH_BYTES = 1 << 20


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the corpus folder ``root``, any path Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staging_path(spark: SparkSession, name: str) -> str:
    """A new path of its own under the session's shared checkpoint folder."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    The result survives lost executors, is computed once however often it is
    read, and starts a new lineage.
    """
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_batch(make: Callable[[pa.RecordBatch], pa.RecordBatch], text_at: int = 1,
             limit: int = BATCH_BYTES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``make`` applied to a partition in small batches, so that memory does not grow with Arrow's.

    A batch holds about ``limit`` bytes of its text column, number ``text_at``; a longer text gets one alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = held = 0
            for i, size in enumerate(pc.binary_length(batch.column(text_at)).to_pylist()):
                if held and held + (size or 0) > limit:
                    yield make(batch.slice(begin, i - begin))
                    begin, held = i, 0
                held += size or 0
            if begin < batch.num_rows:
                yield make(batch.slice(begin))
    return run
