"""Pack tokenised documents into as few sequences of fixed length as best-fit decreasing finds.

Longest pieces are placed first, each into the fullest sequence that still has room for it.  A
segment tree over the room left finds that sequence in logarithmic time.  Which piece of a
length goes where makes no difference, so the tree places all pieces of a length together: it sees
only how many there are of each, the packing spans the whole corpus, and tasks then look up their pieces' places.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stallwise.llm.bpe import byte_symbols
from stallwise.llm.staging import by_batch, corpus_table, staged

BYTE_VOCABULARY = "byte_bpe_50k.json"
CAPACITY, END_ID = 1024, 2
#: Pieces of one length that one task numbers.
ROWS_PER_BUCKET = 5_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RANK = 1 << 40


@lru_cache(maxsize=2)
def _encoder(spec: str) -> tiktoken.Encoding:
    """Encoder of a byte-level vocabulary in JSON form; a worker keeps it for its later tasks."""
    parsed = json.loads(spec)
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class ByteBpe:
    """A byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()

    def encode(self, text: str) -> list[int]:
        try:
            return _encoder(self.spec).encode(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row exceed what its splitting can hold
            return Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids


def vocabulary(path: str | None = None) -> ByteBpe:
    """The vocabulary in the file ``path``; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    return ByteBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


def token_pieces(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of ``capacity`` tokens where they are more.

    One row a piece: the id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``token_ids``,
    little-endian 32-bit integers.  Of a cut document the first piece is the one that may be shorter.
    Null and empty texts are one piece that holds ``end_id`` alone.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, piece, start, length, ids = [], [], [], [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            tokens = np.array([*bpe.encode(text or ""), end_id], "<u4").tobytes()
            n = len(tokens) // 4
            begin, end = 0, (n - 1) % capacity + 1
            while begin < n:
                piece.append(0 if not begin else piece[-1] + 1)
                row.append(i)
                start.append(begin)
                length.append(end - begin)
                ids.append(tokens[4 * begin:4 * end])
                begin, end = end, end + capacity
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                           pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "token_ids"])

    schema = docs.select(id_col).schema.add("piece", "integer").add("start", "long").add("length", "long").add("token_ids", "binary")
    return docs.select(id_col, text_col).mapInArrow(by_batch(cut), schema)


class Rooms:
    """Segment tree over the room left in open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, there: bool) -> None:
        """Say whether a sequence with exactly this much room is open."""
        node = self.leaves + room
        self.any[node] = there
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``."""
        node = self.leaves + length
        if not self.any[node]:
            while node > 1 and (node % 2 or not self.any[node + 1]):  # up, until something lies to the right
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows ``length, rank, pieces, sequence, offset``.

    The pieces of that length numbered ``rank`` and up go one each to ``sequence`` and the following ones, at ``offset``.
    Sequences filled alike are kept together, so the work grows with the capacity and not with the corpus.
    """
    rooms, groups = Rooms(capacity), [[] for _ in range(capacity + 1)]
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            first, there = groups[room].pop() if room else (opened, left)
            fits = min((room or capacity) // length, left)  # the fullest sequence stays so until no more fit in
            used = min(there, left // fits)
            if room is None:
                room, opened = capacity, opened + used
            elif used < there:
                groups[room].append((first + used, there - used))
            for k in range(fits):
                places.append((length, rank, used, first, capacity - room + k * length))
                rank += used
            left -= fits * used
            rest = room - fits * length
            if rest:
                groups[rest].append((first, used))
                rooms.set(rest, True)
            if room < capacity:
                rooms.set(room, bool(groups[room]))
    return np.array(places, np.int64).reshape(-1, 5)


def numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with ``_rank``, their number among those of the same length.

    A frequent length is numbered in several buckets, each starting where the ones before it end.  Order
    depends on the rows alone, so a task that runs again numbers them alike.
    """
    session = pieces.sparkSession
    many = [(n, 1 + count // ROWS_PER_BUCKET) for n, count in counts.items() if count > ROWS_PER_BUCKET]
    buckets = F.broadcast(session.createDataFrame(many, "_length long, _buckets long"))  # one row a length at most
    rows = (pieces.withColumn("_draw", F.xxhash64(*[f"`{c}`" for c in pieces.columns]))
            .join(buckets, F.col("length") == F.col("_length"), "left")
            .withColumn("_bucket", F.pmod("_draw", F.coalesce("_buckets", F.lit(1)))).drop("_length", "_buckets"))
    before = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy(F.col("length").alias("_of"), F.col("_bucket").alias("_in")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("_begin > 0").drop("_n"))
    inside = Window.partitionBy("length", "_bucket").orderBy("_draw", *[f"`{c}`" for c in pieces.columns])
    return (rows.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(begins, (F.col("length") == F.col("_of")) & (F.col("_bucket") == F.col("_in")), "left")
            .withColumn("_rank", F.col("_rank") + F.coalesce("_begin", F.lit(0))).select(*pieces.columns, "_rank"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places in sequences of at most ``capacity`` tokens.

    ``pieces`` is read several times and must give the same rows each time, as a stored table does.  Its column ``length``
    lies between 1 and ``capacity``; the driver gets one count for each length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    length, rank, _, sequence, offset = best_fit(counts, capacity).T
    order = np.lexsort((rank, length))
    keys, first, places, offsets = length[order] * _RANK + rank[order], rank[order], sequence[order], offset[order]
    at, columns = pieces.columns.index("length"), pieces.columns

    def look_up(batches):
        for batch in batches:
            own = batch.column(len(columns)).to_numpy()
            found = np.searchsorted(keys, batch.column(at).to_numpy() * _RANK + own, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places[found] + own - first[found]), pa.array(offsets[found])],
                                             names=[*columns, "sequence_id", "offset"])

    return numbered(pieces, counts).mapInArrow(look_up, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and ``token_ids`` of all its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("_parts")).select(
        "sequence_id", "length", F.aggregate("_parts", F.lit(b""), lambda joined, part: F.concat(joined, part["token_ids"])).alias("token_ids"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise and pack all ``documents``; report where each piece went and a checksum of its ids."""
    pieces = token_pieces(corpus_table(spark, root, "documents"), vocabulary())
    slim = staged(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), "token-pieces")
    return pack(slim)
