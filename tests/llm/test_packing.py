"""Packed pieces against the tokenizer library and a packer that looks through all open sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from stallwise.llm import packing
from stallwise.llm.staging import corpus_table, staged


def plain_best_fit(lengths, capacity):
    """Number of sequences with each amount of room left."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return Counter(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_places_equal_piecewise_best_fit(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 7, 16, 100, 1024])
    lengths = [min(capacity, 1 + int(draw.expovariate(draw.choice([3, 8, 30]) / capacity))) for _ in range(draw.choice([1, 30, 700]))]
    counts = Counter(lengths)
    used, ranks = defaultdict(list), defaultdict(list)
    for length, rank, pieces, sequence, offset in packing.best_fit(counts, capacity).tolist():
        ranks[length] += range(rank, rank + pieces)
        for k in range(pieces):
            used[sequence + k].append((offset, length))
    assert all(sorted(ranks[n]) == list(range(counts[n])) for n in counts)
    rooms = Counter()
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        rooms[capacity - at] += 1
    assert rooms == plain_best_fit(lengths, capacity)


def test_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_BUCKET", 20)
    # Made-up rows: null, empty, a special token, blanks, a long text, repeated and missing ids.
    odd = [(-1, None), (-2, ""), (-3, "a <|endoftext|>  b"), (-4, " " * 3000), (-5, "long text " * 20_000), (-6, "twice"), (-6, "twice"), (None, "no id"), (None, None)]
    rows = [*odd, *[(r.doc_id, r.text) for r in corpus_table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.BYTE_VOCABULARY))
    want = Counter()
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            want[i, piece, a, b - a, np.array(ids[a:b], "<u4").tobytes()] += 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(5)
    packed = staged(packing.pack(staged(packing.token_pieces(docs, packing.vocabulary()), "test-pieces")), "test-packed")
    found = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.token_ids)) for r in found) == want
    inside = defaultdict(list)
    for r in found:
        inside[r.sequence_id].append((r.offset, r.length, bytes(r.token_ids)))
    for r in packing.sequences(packed).collect():
        parts = sorted(inside.pop(r.sequence_id))
        assert [offset for offset, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert r.length == sum(n for _, n, _ in parts) <= 1024 and bytes(r.token_ids) == b"".join(ids for _, _, ids in parts)
    assert not inside
    total = sum(r.length for r in found)
    assert len({r.sequence_id for r in found}) <= 1.01 * total / 1024 + 1


def test_blanks_beyond_the_fast_splitter():
    ids = packing.vocabulary().encode(" " * 1_200_000 + "x")
    assert len(ids) > 1000 and ids[-1] == 2124


def test_checksums(spark):
    found = packing.packing_job(spark, data_dir("sf0.001")).limit(5).collect()
    texts = {r.doc_id: r.text for r in corpus_table(spark, data_dir("sf0.001"), "documents").collect()}
    bpe = packing.vocabulary()
    for r in found:
        ids = [*bpe.encode(texts[r.doc_id] or ""), 2][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, packing.vocabulary())).count() == 0
