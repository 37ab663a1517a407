"""Rearrange texts so that a language model learns to fill in a missing middle.

Texts are cut at code points but stored as UTF-8 bytes.  Only characters of several bytes are
indexed: where they stand, and how many bytes they have beyond one.  A binary search in that list
turns a code point's position into a byte's; in plain ASCII the two are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.staging import by_batch, corpus_table

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 1
#: Per cent of texts that are rearranged, and of these, those whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20


class MultibyteIndex:
    """Positions of the characters that take several bytes in ``data``, an array of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64))
        self.points_at = self.bytes_at - self.excess[:-1]

    def to_points(self, at: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must begin a character or end the data."""
        return at - self.excess[np.searchsorted(self.bytes_at, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte position of each code point position."""
        return at + self.excess[np.searchsorted(self.points_at, at)]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without copying, and where its texts begin and the last ends."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[:ends[-1]] if held else np.zeros(0, np.uint8)
    return data[ends[0]:], ends - ends[0]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, marks: tuple[str, str, str] = MARKS,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each text cut in three at two drawn places, and written with marks in the order that ``form`` names.

    Returns the id and ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  Form
    ``psm`` writes prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` leaves the text as it is
    and has no lengths.  Empty and null texts, and those that contain a mark, are plain.
    Draws depend on seed and id alone: reruns agree, rows that repeat an id and a text come out alike, and all
    rows without an id share one draw.
    """
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(0).to_pylist()
        data, ends = _bytes_of(batch.column(1))
        index = MultibyteIndex(data)
        first = index.to_points(ends[:-1])
        n = index.to_points(ends[1:]) - first
        digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids)
        draws = np.frombuffer(digests, ">u4").reshape(-1, 8).astype(np.int64)
        cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
        at = index.to_bytes(first[:, None] + cuts)
        forms, outputs = [], []
        for i, (begin, a, b, end) in enumerate(zip(ends[:-1].tolist(), *at.T.tolist(), ends[1:].tolist())):
            text = data[begin:end].tobytes()
            prefix, middle, suffix = text[:a - begin], text[a - begin:b - begin], text[b - begin:]
            if not text or draws[i, 2] % 100 >= rearranged or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
                forms.append("plain")
                outputs.append(text)
            elif draws[i, 3] % 100 < suffix_first:
                forms.append("spm")
                outputs.append(b"".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)))
            else:
                forms.append("psm")
                outputs.append(b"".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)))
        plain = np.array([f == "plain" for f in forms], bool)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
             pa.array(outputs, pa.binary()).cast(pa.string())],
            names=[id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = docs.select(id_col).schema
    for name, kind in (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "string")):
        schema = schema.add(name, kind)
    return docs.select(id_col, text_col).mapInArrow(by_batch(rearrange), schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``.

    A rearranged text contains no mark of its own, so its output splits at exactly three.
    """
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    prefix, suffix = (F.when(form == "spm", parts[a]).otherwise(parts[b]) for a, b in ((2, 1), (1, 2)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def infilling_job(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every text of ``documents``, rebuild it from the result, and report digests of both."""
    made = fill_in_middle(corpus_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
