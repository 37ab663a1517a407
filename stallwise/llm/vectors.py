"""Compress vectors to a small code for each part, with codebooks fitted in whole numbers.

Components become integers, and every block of vectors keeps a dictionary of the distinct
integers of each dimension.  A round then squares the difference of each distinct integer to
each codebook entry once; the distance of a part is a sum of values looked up by dictionary code.
Whole numbers make every sum exact, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.llm.staging import corpus_table, staged

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components of one block; its dictionary codes then take half a megabyte, and two bytes hold each.
BLOCK_COMPONENTS = 1 << 18
#: Integers are held within this bound, so that squares and sums fit 64 bits.
LARGEST = 1 << 27


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` of the rows whose vector has only finite components, as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    slim = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    return slim.where(F.col("vector").isNotNull() & finite)


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def in_blocks(rows: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """Blocks of vectors: their ids and labels, the distinct integers of each dimension, and the codes that point to them.

    ``values`` holds the dictionaries one after another, ``ends`` where each ends, and ``codes`` two
    bytes for each dimension and row, dimension by dimension.
    """
    most = max(1, min(1 << 16, BLOCK_COMPONENTS // max(dimensions, 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, most):
                part = batch.slice(begin, most)
                ids, labels, lists = part.columns
                table = whole_numbers(lists.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dimensions), scale)
                found = [np.unique(table[:, d], return_inverse=True) for d in range(dimensions)]
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                yield pa.RecordBatch.from_arrays([
                    whole(ids), whole(labels),
                    whole(pa.array(np.concatenate([np.zeros(0, np.int64), *[v for v, _ in found]]))),
                    whole(pa.array(np.cumsum([len(v) for v, _ in found], dtype=np.int64))),
                    pa.array([b"".join(c.astype("<u2").tobytes() for _, c in found)], pa.binary()),
                ], names=["ids", "labels", "values", "ends", "codes"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"ids array<{kind['id']}>, labels array<{kind['label']}>, values array<long>, ends array<long>, codes binary"
    return rows.mapInArrow(encode, schema)


def nearest(values: np.ndarray, ends: np.ndarray, codes: np.ndarray, books: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and row, and its squared distance, both ``[part, row]``; ties go to the lower entry.

    ``books`` holds the entries of all parts side by side: one row an entry, one column a dimension.
    """
    chosen = np.zeros((len(bounds) - 1, codes.shape[1]), np.int64)
    errors = np.zeros_like(chosen)
    for p, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        distance = np.zeros((codes.shape[1], len(books)), np.int64)
        for d in range(begin, end):
            distinct = values[ends[d - 1] if d else 0:ends[d]]
            distance += np.square(distinct[:, None] - books[:, d])[codes[d]]
        chosen[p] = distance.argmin(1)
        errors[p] = distance.min(1)
    return chosen, errors


def _dictionaries(batch: pa.RecordBatch, row: int, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values``, ``ends`` and ``codes`` of one block, which are the last three columns."""
    values, ends, codes = (batch.column(batch.num_columns - k)[row] for k in (3, 2, 1))
    flat = np.frombuffer(codes.as_py(), "<u2")
    return values.values.to_numpy(), ends.values.to_numpy(), flat.reshape(dimensions, -1) if dimensions else flat.reshape(0, 0)


def refitted(blocks: DataFrame, books: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it.

    Every task adds up its blocks, so what Spark merges and the driver receives is one
    number for each dimension and entry, however many vectors there are.
    """
    entries, dimensions = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((dimensions, entries), np.int64), np.zeros((dimensions, entries), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                values, ends, codes = _dictionaries(batch, row, dimensions)
                chosen, _ = nearest(values, ends, codes, books, bounds)
                for p, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    counts[begin:end] += np.bincount(chosen[p], minlength=entries)
                    for d in range(begin, end):  # sums within a block stay below 2 ** 53, where floats are exact
                        own = values[(ends[d - 1] if d else 0):ends[d]][codes[d]]
                        sums[d] += np.bincount(chosen[p], own, entries).astype(np.int64)
        d, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (d, entry, sums[d, entry], counts[d, entry])], names=["d", "entry", "total", "n"])

    partial = blocks.select("values", "ends", "codes").mapInArrow(add_up, "d long, entry long, total long, n long")
    new = books.copy()
    for r in partial.groupBy("d", "entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[r["entry"], r["d"]] = r["total"] // r["n"]
    return new


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Codes of all vectors, the codebooks, and the dimension at which each part begins and the last one ends.

    Codes come as ``id, label, code, error``: two hex digits a part, and the squared distance to the
    entries they name.  The codebooks start as the parts of the vectors with the smallest ids (missing
    ids last), or of all where there are fewer.  Parts are equally long, or nearly so where the length does not divide.

    Left out are rows whose vector is null, has a missing or infinite component or NaN, or is of another length than
    that of the smallest id.  Repeated rows count each.  Scaled components beyond ``LARGEST`` count as that.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    rows = usable(vectors, id_col, vector_col, label_col)
    by_id = F.col("id").asc_nulls_last(), F.col("vector")
    smallest = rows.orderBy(*by_id).select(F.size("vector").alias("n")).first()
    dimensions = smallest["n"] if smallest else 0
    rows = rows.where(F.size("vector") == dimensions)
    first = [r["vector"] for r in rows.orderBy(*by_id).limit(entries).collect()]
    books = whole_numbers(np.array(first, float).reshape(len(first), dimensions), scale)
    bounds = np.arange(parts + 1) * dimensions // parts
    blocks = staged(in_blocks(rows, dimensions, scale), "vector-blocks")
    for _ in range(rounds if first else 0):
        books = refitted(blocks, books, bounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch.column(0)[row].values, batch.column(1)[row].values
                values, ends, codes = _dictionaries(batch, row, dimensions)
                chosen, errors = nearest(values, ends, codes if dimensions else np.zeros((0, len(ids)), np.int64), books, bounds)
                text = chosen.T.astype(np.uint8).tobytes().hex()
                hexes = [text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(hexes, pa.string()), pa.array(errors.sum(0))], names=["id", "label", "code", "error"])

    schema = StructType([*rows.select("id", "label").schema.fields]).add("code", "string").add("error", "long")
    return blocks.mapInArrow(assign, schema), books, bounds


def codebooks_digest(books: np.ndarray, bounds: np.ndarray) -> str:
    """SHA-256 of all entries' components, in order of part, entry and position."""
    numbers = [x for begin, end in zip(bounds[:-1], bounds[1:]) for x in books[:, begin:end].ravel().tolist()]
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Compress all ``embeddings``; report each vector's code and error, and the error of its label.

    Errors are summed by label first and stored, so a label that holds most vectors adds up on the way
    and is joined back against one row.
    """
    coded, books, bounds = compress(corpus_table(spark, root, "embeddings"))
    coded = staged(coded, "vector-codes")
    labels = staged(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(books, bounds)).alias("codebooks_sha256"))
