"""Compare a Spark result with the same question answered by DuckDB SQL over the raw tables."""

import math
import os

import duckdb

from stallwise.sources.tables import RAW_TABLES


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(scale_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return (1, float(v))
    except Exception:
        pass
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (3, str(v))


def _key(row):
    """Sort key: floats rounded so that last-digit differences between engines do not reorder rows.

    Distances come from acos near 1, where the engines' sin and cos differ in the last bits; a
    tolerance of 1e-6 (relative or absolute) absorbs that.
    """
    return tuple((t, round(x, 4)) if t == 1 else (t, x) for t, x in row)


def _close(a, b):
    if a[0] == 1 and b[0] == 1 and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
