"""Remove passages that repeat earlier ones, by sorting suffixes.

A byte goes if some string of ``length`` bytes that covers it also starts earlier in the corpus.  Sorting the
suffixes of every position would move the corpus a hundred times over.  Instead each string of
``length`` bytes chooses an anchor inside itself by content alone (the least hash among its parts of ``PART``
bytes), so equal strings choose equal anchors.  Consecutive strings with one anchor form a run.  The
suffixes that begin at anchors are sorted, with hashed text as tokens: first the anchor's part, then the run.

1. Sampled splitters deal the suffixes to tasks by their leading tokens; each task sorts its own by
   multikey quicksort and compares neighbours; the edges of all tasks are compared last.  All but the
   first of equal runs are repeats.
2. Runs that share an anchor but differ further out can still share some of their strings.  Those few are
   compared string by string on their own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.staging import corpus_table, staged

LENGTH = 100
PART = 32
#: Runs with one anchor that one task compares; those of more frequent anchors are grouped string by string.
RUNS_PER_KEY = 4_000
BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of all strings of ``data`` whose length is a power of two; other lengths are put together from them."""

    def __init__(self, data: np.ndarray, longest: int):
        x = _mixed((data.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER))
        self.levels, factor, n = {1: x}, _MULTIPLIER, 1
        while 2 * n <= longest:
            x = x[:-n] * np.uint64(factor) + x[n:] if len(x) > n else x[:0]
            factor, n = factor * factor & _WRAP, 2 * n
            self.levels[n] = x

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for n in sorted(self.levels, reverse=True):
            while length >= n:
                out = out * np.uint64(_MULTIPLIER) + self.levels[n][starts]
                starts, length = starts + n, length - n
        return _mixed(out)


def runs_of(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Runs in concatenated documents: anchor hash, hash of the whole run, first string's start, number of strings."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none
    hashes = Hashes(data, 64)
    choice = length - part + 1
    token = hashes.at(np.arange(len(data) - part + 1), part)
    place = np.uint64((1 << (len(data).bit_length())) - 1)
    least = (token & ~place) | np.arange(len(token), dtype=np.uint64)  # of equal hashes, the leftmost is least
    n = 1
    while 2 * n <= choice:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if choice > n:
        least = np.minimum(least[:n - choice], least[choice - n:])
    anchor = (least & place).astype(np.int64)
    begins = np.append(0, ends[:-1])
    inside = np.zeros(len(data) + 1, np.int8)
    long_enough = ends - begins >= length
    np.add.at(inside, begins[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    valid = np.cumsum(inside, dtype=np.int8)[:len(anchor)] > 0
    change = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(valid & np.append(True, change | ~valid[:-1]))
    last = np.flatnonzero(valid & np.append(change | ~valid[1:], True))
    at = anchor[first]
    shape = ((at - first) * length + last - first).astype(np.uint64)
    run = _mixed(hashes.at(first, length) * np.uint64(_MULTIPLIER) + _mixed(hashes.at(last, length) + shape))
    return token[at], run, first, last - first + 1


def text_blocks(ids: pa.Array, texts: pa.Array, length: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents in blocks of bounded size: bytes, ends, ids, and where each piece starts in its document.

    A longer text is cut into pieces that share ``length - 1`` bytes, so each string lies in exactly one.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def block():
        return (np.frombuffer(b"".join(x[2] for x in held), np.uint8), np.cumsum([len(x[2]) for x in held]),
                np.array([x[0] for x in held]), np.array([x[1] for x in held]))

    for key, text in zip(ids, texts):
        raw = text.as_py().encode() if text.is_valid else b""
        for at in range(0, max(len(raw) - length + 1, 0), limit - length + 1):
            piece = raw[at:at + limit]
            if held and size + len(piece) > limit:
                yield block()
                held, size = [], 0
            held.append((key.as_py(), at, piece))
            size += len(piece)
    if held:
        yield block()


def anchored_suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``token, run, doc, start, n`` for every run of ``docs`` (``doc, text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, ids, offsets in text_blocks(batch.column(0), batch.column(1), length):
                token, run, first, n = runs_of(data, ends, length)
                owner = np.searchsorted(ends, first, side="right")
                start = first - np.append(0, ends[:-1])[owner] + offsets[owner]
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(run.view(np.int64)), pa.array(ids[owner]),
                                                  pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], names=["token", "run", "doc", "start", "n"])
    return docs.mapInArrow(find, "token long, run long, doc long, start int, n int")


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys, most significant first: each further key sorts only rows still equal."""
    order = np.argsort(keys[0], kind="quicksort")
    equal = np.append(False, np.diff(keys[0][order]) == 0)
    for key in keys[1:]:
        tied = np.flatnonzero(equal | np.append(equal[1:], False))
        if not len(tied):
            break
        group = np.cumsum(~equal)[tied]
        order[tied] = order[tied][np.lexsort((key[order[tied]], group))]
        equal &= np.append(False, np.diff(key[order]) == 0)
    return order


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sorted suffixes that share their anchor's token with a neighbour, or lie at a task's edge.

    ``repeat`` marks runs equal to an earlier one in the same task, ``several`` anchors with different runs
    there, ``edge`` a task's first (1) and last (2) row, or both (3), and ``bucket`` numbers the tasks in order.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch([pa.array([], pa.int64())] * 5, names=names)])
        if not table.num_rows:
            return
        keys = [table.column(c).to_numpy() for c in names]
        order = multikey_order(keys[:4])
        token, run, doc, start, n = (k[order] for k in keys)
        new_token = np.append(True, token[1:] != token[:-1])
        new_run = new_token | np.append(True, run[1:] != run[:-1])
        group = np.cumsum(new_token) - 1
        size, runs = np.bincount(group), np.bincount(group, weights=new_run)
        keep = (size[group] > 1) | (group == 0) | (group == group[-1])
        edge = np.zeros(len(token), np.int8)
        edge[0] += 1
        edge[-1] += 2
        columns = [token, run, doc, start.astype(np.int32), n.astype(np.int32), ~new_run, runs[group] > 1, edge, np.full(len(token), TaskContext.get().partitionId(), np.int32)]
        for i in range(0, len(token), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(c[part][keep[part]]) for c in columns], names=[*names, "repeat", "several", "edge", "bucket"])

    names = ["token", "run", "doc", "start", "n"]
    return (suffixes.repartitionByRange("token", "run", "doc", "start")
            .mapInArrow(sort, "token long, run long, doc long, start int, n int, repeat boolean, several boolean, edge byte, bucket int"))


def compare_edges(compared: DataFrame) -> DataFrame:
    """``compared`` with ``repeat`` and ``several`` also right for groups that go on from one task to the next.

    The driver sees two rows a task.
    """
    edges = compared.where("edge > 0").select("bucket", "edge", "token", "run", "several").collect()
    several: dict[int, bool] = {}
    again: list[int] = []
    last = None
    for e in sorted(edges, key=lambda e: (e["bucket"], e["edge"])):
        several[e["token"]] = several.get(e["token"], False) or e["several"]
        if e["edge"] & 1 and last:
            if last["token"] == e["token"]:
                several[e["token"]] |= last["run"] != e["run"]
                if last["run"] == e["run"]:
                    again.append(e["bucket"])
        last = e
    spark = compared.sparkSession
    mixed = spark.createDataFrame([(t,) for t, s in several.items() if s], "token long").withColumn("_several", F.lit(True))
    known = compared.join(F.broadcast(mixed), "token", "left")
    first = (F.col("edge").bitwiseAND(1) == 1) & F.col("bucket").isin(again) if again else F.lit(False)
    return known.withColumn("several", F.coalesce("_several", "several")).withColumn("repeat", F.col("repeat") | first).drop("_several")


def shared_strings(docs: DataFrame, runs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Strings of ``runs`` (``token, doc, start, n``) that also start earlier in one of them, as ``doc, start, n``.

    Each run takes its own bytes along, and runs of one anchor meet in one task.  Anchors with very many
    different runs would overload it; their strings are compared one by one through Spark's own grouping.
    """
    spans = runs.groupBy("doc").agg(F.collect_list(F.struct("token", "start", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*batch.columns):
                raw, rows = text.as_py().encode(), own.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["token"] for r in rows], pa.int64()), pa.array([doc.as_py()] * len(rows), pa.int64()), pa.array([r["start"] for r in rows], pa.int32()),
                    pa.array([raw[r["start"]:r["start"] + r["n"] + length - 1] for r in rows], pa.binary())], names=["key", "doc", "start", "bytes"])

    pieces = staged(docs.join(spans, "doc").select("doc", "text", "runs").mapInArrow(cut, "key long, doc long, start int, bytes binary"), "shared-runs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, set()
        for batch in batches:
            found = []
            for k, doc, start, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    key, seen = k, set()
                begin = None
                for i in range(len(raw) - length + 1):
                    if (s := raw[i:i + length]) in seen:
                        begin = i if begin is None else begin
                    else:
                        seen.add(s)
                        if begin is not None:
                            found.append((doc, start + begin, i - begin))
                            begin = None
                if begin is not None:
                    found.append((doc, start + begin, len(raw) - length + 1 - begin))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))], names=["doc", "start", "n"])

    def solved(rows: DataFrame) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key", "doc", "start").select("key", "doc", "start", "bytes").mapInArrow(compare, "doc long, start int, n int")

    def single(rows: DataFrame) -> DataFrame:
        """Every string of the runs by itself."""
        each = rows.select("doc", "start", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("_i"))
        own = F.substring(F.col("bytes"), F.col("_i") + 1, F.lit(length))
        return each.select("doc", (F.col("start") + F.col("_i")).alias("start"), own.alias("bytes"))

    crowded = pieces.groupBy("key").count().where(F.col("count") > RUNS_PER_KEY).select("key")
    usual = solved(pieces.join(crowded, "key", "left_anti"))
    strings = single(pieces.join(crowded, "key", "left_semi"))
    earliest = strings.groupBy("bytes").agg(F.min(F.struct("doc", "start")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = strings.join(earliest, "bytes").where(F.struct("doc", "start") != F.col("_first"))
    return usual.unionByName(again.select("doc", "start", F.lit(1).alias("n")))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, start, n``: in each document, starts of strings that also start earlier (``n`` of them in a row)."""
    compared = compare_edges(staged(compare_neighbours(anchored_suffixes(docs, length)), "suffixes"))
    equal = compared.where("repeat").select("doc", "start", "n")
    return equal.unionByName(shared_strings(docs, compared.where("several and not repeat"), length))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` (``id, text``) with ``doc``, a number of each row's own that rises with the id.

    Ids that are all different serve as they are.  Otherwise rows are sorted by id, those with one id by their text's hash.
    """
    if docs.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return docs.select(F.col("id").alias("doc"), "text", "id")
    order = ["id", "_hash", "_row"]  # the last spreads a row given very often over several tasks
    rows = docs.withColumn("_hash", F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
    return staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.monotonically_increasing_id().alias("doc"), "text", "id"), "numbered")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``n_bytes, n_removed, n_spans`` (removed stretches) and ``kept``, the bytes that stay.

    Texts are read as UTF-8 bytes, a null text as empty; cuts may fall inside a character.  Documents are
    ordered by id, an integer; matches never cross documents.  What repeats is judged on the input.  Rows that share an id are documents of their own.
    """
    slim = numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))
    gone = repeated_spans(slim.select("doc", "text"), length).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own_id, text, spans in zip(*batch.columns):
                raw = text.as_py().encode()
                flips = np.zeros(len(raw) + 1, np.int32)
                if spans.is_valid and len(spans):
                    own = spans.values
                    start, n = own.field("start").to_numpy(), own.field("n").to_numpy()
                    np.add.at(flips, start, 1)
                    np.add.at(flips, start + n + length - 1, -1)
                lost = np.cumsum(flips)[:-1] > 0
                kept = np.frombuffer(raw, np.uint8)[~lost].tobytes()
                begins = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(len(lost) > 0 and lost[0])
                out.append((own_id.as_py(), len(raw), len(raw) - len(kept), begins, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return slim.join(gone, "doc", "left").select("id", "text", "spans").mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every text of ``documents`` each passage of 100 bytes or more that repeats an earlier one."""
    cleaned = remove_repeats(corpus_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
