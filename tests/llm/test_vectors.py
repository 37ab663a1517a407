"""Vector codes against a plain version of the same rounds."""

import hashlib
import math

import pytest

from conftest import data_dir
from stallwise.llm import vectors
from stallwise.llm.staging import corpus_table

KIND = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """``vec_id -> (code, error)`` and all codebook components, by nested loops over Python integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    found, books = {i: ("", 0) for i, _, _ in kept}, []
    for p in range(parts):
        own = [(i, v[p * size:(p + 1) * size]) for i, v, _ in kept]
        book = [v for _, v in own[:entries]]
        distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        for step in range(rounds + 1):
            chosen = [min((distance(v, e), k) for k, e in enumerate(book)) for _, v in own]
            if step < rounds:
                groups = [[v for (_, v), (_, k) in zip(own, chosen) if k == entry] for entry in range(len(book))]
                book = [[sum(column) // len(group) for column in zip(*group)] if group else entry for group, entry in zip(groups, book)]
        for (i, _), (error, k) in zip(own, chosen):
            found[i] = (found[i][0] + f"{k:02x}", found[i][1] + error)
        books += [x for entry in book for x in entry]
    return found, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 64 * 70)  # several blocks a task
    table = corpus_table(spark, data_dir("odd"), "embeddings").limit(400)
    given = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    broken = [(-3, None, 1), (-2, [float("nan")] * 64, 1), (-1, [None, *[0.5] * 63], 2), (-4, [float("-inf"), *[0.5] * 63], 2)]
    rows = [*given, *broken]
    coded, books, bounds = vectors.compress(spark.createDataFrame([(*r, "x") for r in rows], KIND).repartition(3))
    want, digest = plain_codes(rows)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == want
    assert vectors.codebooks_digest(books, bounds) == digest


def test_label_errors_add_up(spark):
    found = vectors.vector_codes_job(spark, data_dir("odd")).collect()
    labels = {r.vec_id: r.label for r in corpus_table(spark, data_dir("odd"), "embeddings").collect()}
    assert len({r.codebooks_sha256 for r in found}) == 1 and len(found) > 400
    sums = {}
    for r in found:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert None in sums and all(r.label_error == sums[labels[r.vec_id]] for r in found)


@pytest.mark.parametrize("rows, want", [
    ([], set()),
    ([(1, None, 1, "")], set()),
    ([(5, [1.0] * 8, 1, ""), (5, [1.0] * 8, 1, ""), (None, [2.0] * 8, None, "")], {(5, "00" * 8, 0), (None, "02" * 8, 0)}),
    ([(1, [], 1, ""), (2, [], 1, "")], {(1, "00" * 8, 0), (2, "00" * 8, 0)}),
    ([(1, [1e30, -1e30, 3.0], 1, ""), (2, [1.0] * 8, 1, "")], {(1, "00" * 8, 0)}),
])
def test_odd_vectors(spark, rows, want):
    """No rows, repeated rows and ids, missing ids, vectors of no, uneven or another length, and very large numbers."""
    coded, _, _ = vectors.compress(spark.createDataFrame(rows, KIND))
    got = coded.collect()
    assert {(r.id, r.code, r.error) for r in got} == want
