"""Operators against brute-force versions on small hand-made inputs with odd rows."""

import datetime as dt
from decimal import Decimal
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallwise.functions.geo import great_circle_km
from stallwise.functions.text import audit_fields, exact_long
from stallwise.operators.radius import CROWDED, candidate_pairs, radius_join
from stallwise.operators.sequence import numbered_rows, sequence_number


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(b[1] - a[1]))
    return 6371.0 * math.acos(max(-1.0, min(1.0, x)))


POINTS = [
    ("a", 41.88, -87.62), ("b", 41.885, -87.625), ("c", 41.95, -87.62), ("d", None, -87.6),
    ("e", 89.999, 10.0), ("f", 89.999, -170.0), ("g", 0.0, 179.999), ("h", 0.0, -179.999),
    ("i", 41.88, -87.62), ("j", -33.86, 151.21), ("k", 41.8801, -87.6201),
]


def test_radius_join_matches_brute_force(spark):
    df = spark.createDataFrame(POINTS, "id STRING, lat DOUBLE, lon DOUBLE")
    left = df.select(F.col("id").alias("l"), F.col("lat").alias("llat"), F.col("lon").alias("llon"))
    right = df.select(F.col("id").alias("r"), F.col("lat").alias("rlat"), F.col("lon").alias("rlon"))
    got = {(r.l, r.r) for r in radius_join(left, right, "llat", "llon", "rlat", "rlon", 1.60934).collect()}
    want = set()
    for a in POINTS:
        for b in POINTS:
            if a[1] is not None and b[1] is not None and _km(a[1:], b[1:]) <= 1.60934:
                want.add((a[0], b[0]))
    assert got == want
    assert ("e", "f") in got and ("g", "h") in got  # across the pole and the date line


def test_radius_join_cuts_crowded_cubes(spark):
    """A dense city, a sparse suburb and 70 points on one spot: the same pairs from about two thirds of the comparisons."""
    rng, km = np.random.default_rng(5), 1.60934
    lat = np.concatenate([41.8 + rng.random(3000) * 0.08, 42.3 + rng.random(200) / 5, np.full(CROWDED + 6, 10.0)])
    lon = np.concatenate([-87.7 + rng.random(3000) * 0.1, -88.2 + rng.random(200) / 5, np.full(CROWDED + 6, 20.0)])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))], "id LONG, lat DOUBLE, lon DOUBLE")
    sides = df.toDF("l", "llat", "llon"), df.toDF("r", "rlat", "rlon"), "llat", "llon", "rlat", "rlon", km

    p, l = np.radians(lat), np.radians(lon)
    place = 6371.0 * np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], axis=1)
    chord = np.sqrt(((place[:, None] - place[None]) ** 2).sum(axis=2))
    want = set(zip(*map(np.ndarray.tolist, np.nonzero(2 * 6371.0 * np.arcsin(chord / 2 / 6371.0) <= km))))
    got = radius_join(*sides).select("l", "r").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want

    cubes = np.floor(place / km)
    whole = int((np.abs(cubes[:, None] - cubes[None]).max(axis=2) <= 1).sum())
    assert len(want) <= candidate_pairs(*sides).count() < 0.7 * whole


def test_radius_join_plan_has_no_nested_loop(spark):
    df = spark.createDataFrame(POINTS, "id STRING, lat DOUBLE, lon DOUBLE")
    right = df.select(F.col("id").alias("r"), F.col("lat").alias("rlat"), F.col("lon").alias("rlon"))
    plan = radius_join(df, right, "lat", "lon", "rlat", "rlon", 2.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert [line for line in plan.splitlines() if "Join [_cx" in line and "Inner" in line]
    assert not [line for line in plan.splitlines() if "Join [_cx" in line and "SIN(" in line]  # angles are computed once a point, not once a pair


def test_radius_join_gives_great_circle_distances(spark):
    df = spark.createDataFrame(POINTS, "id STRING, lat DOUBLE, lon DOUBLE")
    pairs = radius_join(df.toDF("l", "llat", "llon"), df.toDF("r", "rlat", "rlon"), "llat", "llon", "rlat", "rlon", 20.0, "km")
    assert pairs.columns == ["l", "llat", "llon", "r", "rlat", "rlon", "km"]
    rows = pairs.withColumn("want", great_circle_km(*map(F.col, ("llat", "llon", "rlat", "rlon")))).collect()
    assert len(rows) > len(POINTS) and all(r.km == r.want for r in rows)


def test_great_circle_null_and_coincident(spark):
    row = spark.range(1).select(
        great_circle_km(F.lit(41.0), F.lit(-87.0), F.lit(41.0), F.lit(-87.0)).alias("zero"),
        great_circle_km(F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0), F.lit(1.0)).alias("missing"),
    ).first()
    assert row.zero == 0.0 and row.missing is None


def test_sequence_number_equals_plain_row_number_under_skew(spark):
    rows = [(1, dt.datetime(2026, 1, 1 + i % 20, i % 24), i) for i in range(400)]  # one hot key
    rows += [(k, dt.datetime(2026, 1, 1 + (k * 7 + j) % 28), 1000 + k * 10 + j) for k in range(2, 30) for j in range(3)]
    rows += [(None, dt.datetime(2026, 1, 5), 5000)]
    df = spark.createDataFrame(rows, "k BIGINT, t TIMESTAMP_NTZ, id BIGINT")
    got = sequence_number(df, ["k"], F.to_date("t"), [F.col("t"), F.col("id")], "n")
    want = df.withColumn("m", F.when(F.col("k").isNotNull(),
                                     F.row_number().over(Window.partitionBy("k").orderBy("t", "id"))))
    joined = got.join(want, "id")
    assert joined.filter(~F.col("n").eqNullSafe(F.col("m"))).count() == 0
    assert got.count() == df.count()


def _pivot_by_rules(cells, sort_col, max_rows, max_cols):
    """The trimming rules written out directly: global ranks over all cells."""
    cols = sorted({c for _, c, _ in cells})
    col_rank = {c: i + 1 for i, c in enumerate(cols)}

    def key(cell):
        r, c, m = cell
        k = col_rank[c]
        return (1 if k == sort_col else 2, -m if k == sort_col else 0, -m, k, r)

    order = sorted(cells, key=key)
    cell_rank = {(r, c): i + 1 for i, (r, c, _) in enumerate(order)}
    min_rank = {}
    for (r, c), n in cell_rank.items():
        min_rank[r] = min(min_rank.get(r, n), n)
    row_rank = {r: i + 1 for i, r in enumerate(sorted(min_rank, key=min_rank.get))}
    first_of_col = {}
    for (r, c) in cell_rank:
        if c not in first_of_col or min_rank[r] < min_rank[first_of_col[c]]:
            first_of_col[c] = r
    kept = set()
    for (r, c), n in cell_rank.items():
        if (col_rank[c] <= max_cols or n == min_rank[r]) and (row_rank[r] <= max_rows or first_of_col[c] == r):
            kept.add((r, c))
    return kept


def test_exact_long_and_audit_fields(spark):
    df = spark.createDataFrame([
        (" 12345 ", '[{"fields": {"status": "on_sales_allowed", "integration_slugs": "GateLink"}}]'),
        ("12345.0", '[{"fields": {"status": "off_sale"'),  # made up for the test: a truncated document
        ("\t77\n", None),
        ("TBD", '{"fields": {"status": "on_sales_allowed"}}'),
        ("007", None),
        (None, "[]"),
    ], "ref STRING, doc STRING")
    rows = df.select(exact_long(F.col("ref")).alias("id"), audit_fields(F.col("doc"))["status"].alias("s")).collect()
    assert [r.id for r in rows] == [12345, None, 77, None, None, None]
    assert [r.s for r in rows] == ["on_sales_allowed", None, None, None, None, None]


@pytest.mark.parametrize("rows", [0, 1, 5_000])
def test_rows_numbered_in_ranges(spark, rows):
    df = spark.range(rows).selectExpr("struct(if(id % 3 = 0, null, id % 7) AS a, -id AS b) AS at")
    order = lambda r: (r["at"]["a"] is not None, r["at"]["a"] or 0, r["at"]["b"])
    found = sorted(numbered_rows(df, "at", "n", rows_per_task=300).collect(), key=order)
    assert [r["n"] for r in found] == list(range(1, rows + 1))


def _two_places(spark):
    """Thirty made-up facilities in one town; every third has a second opportunity, some of them far from the first."""
    rng = np.random.default_rng(3)
    rows = [(f"{i:03d}-{k}", str(i), False, 41.88 + rng.random() * 0.05, -87.62 + rng.random() * 0.05, "Loop")
            for i in range(30) for k in range(2 if i % 3 == 0 else 1)]
    rows += [("gone", "1", True, 41.9, -87.6, "Loop"), ("nowhere", "2", False, None, None, "Loop")]
    return spark.createDataFrame(rows, "opportunity_id STRING, spot_ref STRING, is_deleted BOOLEAN, latitude DOUBLE, longitude DOUBLE, market STRING")
