"""Row numbering within groups that stays balanced when one group is huge.

``row_number() over (partition by k order by t)`` sends a whole group to one
task.  When one key holds a large share of all rows (a corporate account, a
stadium garage), that task holds it all.  Here the group is cut into buckets
that follow the order (for instance the day of ``t``): rows are numbered
within each (key, bucket), bucket sizes are counted with a partial
aggregation, and a running sum of the sizes of earlier buckets shifts the local
numbers into group numbers.  The result equals the plain window; no task
holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                    name: str, counted: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in its ``keys`` group by ``order``.

    ``bucket`` must never decrease along ``order`` within a group (the date of
    the first order column does this), and ``order`` should end with a unique
    column so positions are deterministic.  Rows with a NULL key get NULL.
    ``counted`` are the same rows where they are cheaper to count, for instance before other columns were added.
    """
    keys = list(keys)
    staged = df.withColumn("_seq_bucket", bucket)
    group = [*keys, "_seq_bucket"]
    local = staged.withColumn(
        "_seq_local", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    sizes = (staged if counted is None else counted.withColumn("_seq_bucket", bucket)).groupBy(*group).agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = Window.partitionBy(*keys).orderBy("_seq_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_before"))
    out = local.join(offsets, group, "left")
    return out.withColumn(name, (F.col("_seq_local") + F.col("_seq_before")).cast("int")).drop(
        "_seq_bucket", "_seq_local", "_seq_before"
    )


#: Most ranges that numbered_rows cuts a table into, and rows of each that the driver sees to choose their bounds.
RANGES, SEEN_PER_RANGE = 256, 20


def numbered_rows(df: DataFrame, order: str, name: str, rows_per_task: int = 100_000) -> DataFrame:
    """``df`` with ``name``, each row's place (from 1) in the order of the unique struct ``order``, without one task sorting all.

    Rows are cut into ranges at values seen in a small sample, numbered within their range and moved up by the
    rows of the ranges before.  The sample decides only how even the ranges are, never a row's number.
    """
    total = df.count()
    ranges = min(RANGES, 1 + total // rows_per_task)
    seen = df.select(order).sample(min(1.0, ranges * SEEN_PER_RANGE / total), seed=1).orderBy(order).collect() if ranges > 1 else []
    fields = df.schema[order].dataType.fields
    bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r[0], fields)]) for r in seen[SEEN_PER_RANGE::SEEN_PER_RANGE]]
    if not bounds:  # few enough for one task
        return df.withColumn(name, F.row_number().over(Window.orderBy(order)))
    placed = df.withColumn("_range", F.size(F.filter(F.array(*bounds), lambda b: b <= F.col(order))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return placed.withColumn(name, inside).join(F.broadcast(offsets), "_range").withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
