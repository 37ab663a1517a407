"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are mapped to the number of set bits in each segment of two bits.  The Manhattan distance of
these counts never exceeds the number of differing bits, so close fingerprints are close
points.  If two points differ by at most d in all, then of d + 3 groups of segments at least three agree:
a grid for each choice of three groups brings every close pair into a common cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.components import connected_components
from stallwise.llm.staging import by_batch, corpus_table, staged, unused

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
EQUAL_GROUPS = 3
#: Fingerprints that one task compares within a cell; larger cells are compared in pairs of parts.
CELL_LIMIT = 50_000
_SMALL = 24
_EVEN = np.uint64(0x5555555555555555)


def fingerprints_of(texts: list[str | None], words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is in over half the shingles' hashes; without words, 0."""
    hashes: list[int] = []
    counts = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = (text or "").encode().lower().split()
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        n = max(len(words) - words_per_shingle + 1, min(len(words), 1))
        begins = [0, *(ends[:n - 1] + 1).tolist()] if n else []
        stops = ends[-n:].tolist() if n else []
        hashes += [digest(joined[a:b], SEED) for a, b in zip(begins, stops)]
        counts.append(n)
    sizes, h = np.array(counts), np.array(hashes, np.uint64)
    out = np.zeros(len(texts), np.uint64)
    if not len(h):
        return out
    # Bits are added in eight byte lanes at once, over runs short enough for a byte.
    runs = -(-sizes // 255)
    run_text = np.repeat(np.arange(len(sizes)), runs)
    starts = (np.cumsum(sizes) - sizes)[run_text] + 255 * (np.arange(len(run_text)) - (np.cumsum(runs) - runs)[run_text])
    full = np.flatnonzero(sizes)
    heads = np.cumsum(runs)[full] - runs[full]
    for bit in range(8):
        lanes = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), heads, axis=0)
        for lane in range(8):
            out[full] |= (2 * sums[:, lane] > sizes[full]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp`` of every row, the fingerprint as signed integer."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = fingerprints_of(batch.column(1).to_pylist(), words_per_shingle)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["id", "fp"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(by_batch(run), slim.select("id").schema.add("fp", "long"))


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, written in unary (0, 1, 3): differing bits of two such codes are their Manhattan distance."""
    pairs = fp >> np.uint64(1)
    return ((fp | pairs) & _EVEN) | ((fp & pairs & _EVEN) << np.uint64(1))


def close_links(fp: np.ndarray, cell: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each cell, whatever chains of close fingerprints connect.

    ``cell`` is sorted.  Small cells are compared row by row at growing distance.  In a large one each
    fingerprint is compared only with those not yet reached, so a tight group needs one pass.
    """
    point = segment_counts(fp)
    close = lambda a, b: (np.bitwise_count(point[a] ^ point[b]) <= max_bits) & (np.bitwise_count(fp[a] ^ fp[b]) <= max_bits)
    heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    sizes = np.diff(np.append(heads, len(cell)))
    left, right = [], []
    end = np.repeat(heads + sizes, sizes)
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _SMALL), sizes))
    for step in range(1, _SMALL):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        hit = rows[close(rows, rows + step)]
        left.append(hit)
        right.append(hit + step)
    for k in np.flatnonzero(sizes > _SMALL):
        waiting, reached = np.arange(heads[k], heads[k] + sizes[k]), []
        while len(waiting):
            if not reached:
                reached.append(waiting[0])
                waiting = waiting[1:]
            at = reached.pop()
            near = close(at, waiting)
            if near.any():
                new = waiting[near]
                left.append(np.full(len(new), at))
                right.append(new)
                reached += new.tolist()
                waiting = waiting[~near]
    none = np.zeros(0, np.int64)
    return fp[np.concatenate([none, *left])], fp[np.concatenate([none, *right])]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links ``a, b`` whose chains connect exactly the distinct fingerprints ``fp`` that chains of at most ``max_bits`` differing bits connect."""
    groups = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(32), max_bits + EQUAL_GROUPS)]
    masks = [sum(some) for some in combinations(groups, EQUAL_GROUPS)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    even, pair = F.lit(int(_EVEN)), F.shiftrightunsigned("fp", 1)
    point = F.col("fp").bitwiseOR(pair).bitwiseAND(even).bitwiseOR(F.shiftleft(F.col("fp").bitwiseAND(pair).bitwiseAND(even), 1))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("_point").bitwiseAND(F.lit(signed(m))).alias("cell")) for i, m in enumerate(masks)])
    placed = prints.select("fp", point.alias("_point")).select("fp", F.inline(cells))
    crowded = (placed.groupBy("grid", "cell").count().where(F.col("count") > cell_limit)
               .select("grid", "cell", F.ceil(F.col("count") / (cell_limit // 2)).alias("_parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("_parts"))
    with_each = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda p: F.least(own, p) * F.col("_parts") + F.greatest(own, p))
    dealt = placed.join(crowded, ["grid", "cell"], "left").select(
        "grid", "cell", "fp", F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(with_each)).alias("part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            held = table if held is None else np.concatenate([held, table], 1)
            same = (held[:3] == held[:3, -1:]).all(0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0  # the last cell may go on in the next batch
            if cut:
                yield from links(held[:, :cut])
                held = held[:, cut:]
        if held is not None:
            yield from links(held)

    def links(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.append(True, (table[:3, 1:] != table[:3, :-1]).any(0))
        a, b = close_links(table[3].view(np.uint64), np.cumsum(new), max_bits)
        pairs = np.unique(np.stack([a.view(np.int64), b.view(np.int64)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    spread = dealt.repartition("grid", "cell", "part").sortWithinPartitions("grid", "cell", "part").select("grid", "cell", "part", "fp")
    return spread.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: its id, ``fingerprint`` in hex and ``component_id``, the smallest id among all documents it is linked to by chains.

    Texts are compared in lower case (A-Z) and by their words alone.  Null and empty texts have fingerprint
    zero and link like others.  Equal fingerprints are joined first, so copies are never compared.
    """
    prints = staged(fingerprint_documents(docs, id_col, text_col, words_per_shingle), "fingerprints")
    groups = staged(prints.groupBy("fp").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")), "equal-fingerprints")
    roots = staged(connected_components(near_links(groups.select("fp"), max_bits)), "fingerprint-components")
    linked = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_n")).where("_n > 1")
    known = linked.join(least.select("root", "component_id"), "root").select("fp", "component_id")
    return prints.join(known, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller id; all columns as they were.

    Rows that repeat an id count as one document: they stay or go together.
    """
    found = near_duplicates(docs.select(id_col, text_col), id_col, text_col, words_per_shingle, max_bits)
    name = unused(docs, "_gone")
    gone = found.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias(name))
    return docs.join(gone, F.col(id_col) == F.col(name), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates of ``documents`` by fingerprint."""
    return near_duplicates(corpus_table(spark, root, "documents"))
