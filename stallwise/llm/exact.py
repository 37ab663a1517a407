"""Exact de-duplication that survives very large groups of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.llm.staging import corpus_table

SALTS = 32


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   salts: int = SALTS) -> DataFrame:
    """One row per distinct text: the row with the largest id, and the size of its group.

    Three combining steps, each grouping by digest *and* full text, so a digest
    collision cannot merge different texts: Spark first combines the copies
    within each input partition, then merges the partitions that share a salt,
    and last merges the at most ``salts`` winners of each text.  A text that fills a third
    of the table therefore reaches no task more than once per partition.

    Returns ``digest`` (SHA-256 of the text, hex), ``copies`` and ``keep``, a struct of
    all columns of the surviving row.  A null text counts as empty.  Of rows that
    repeat an id with the same text, one survives; null ids lose to any other.
    """
    fields = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The text travels once, as a grouping key; the surviving row gets it back at the end.
    best = F.struct(F.col(id_col).alias("_id"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(fields)],
                    F.col(text_col).isNull().alias("_null"))
    rows = docs.select(F.sha2(text, 256).alias("digest"), text.alias("_text"), best.alias("best"),
                       (F.spark_partition_id() % salts).alias("_salt"))
    merged = (rows.groupBy("digest", "_salt", "_text").agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("n"))
              .groupBy("digest", "_text").agg(F.max("best").alias("best"), F.sum("n").alias("copies")))
    back = [F.when(~F.col("best._null"), F.col("_text")).alias(c) if c == text_col else F.col(f"best.c{fields.index(c)}").alias(c)
            for c in docs.columns]
    return merged.select("digest", "copies", F.struct(*back).alias("keep"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row with its group of equal texts: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Groups are found by :func:`distinct_texts`.  Only groups of two or more are joined
    back, on digest and length, so the join moves ids and digests but no text.  Of rows that repeat the
    id that stays, one is kept.
    """
    slim = docs.select(id_col, text_col)
    groups = distinct_texts(slim, id_col, text_col, salts).where("copies > 1").select(
        F.col("digest").alias("_digest"), F.length(F.coalesce(F.col(f"keep.{text_col}"), F.lit(""))).alias("_length"),
        F.col(f"keep.{id_col}").alias("_keep"), "copies")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = slim.select(id_col, F.sha2(text, 256).alias("text_sha256"), F.length(text).alias("_size"))
    joined = rows.join(groups, (F.col("text_sha256") == F.col("_digest")) & (F.col("_size") == F.col("_length")), "left")
    keep = F.when(F.col("copies").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    first = F.row_number().over(Window.partitionBy("text_sha256", id_col).orderBy("_size")) == 1
    return joined.select(id_col, keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                         (keep.eqNullSafe(F.col(id_col)) & first).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns as they were."""
    return distinct_texts(docs, id_col, text_col).select("keep.*")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the equal texts of ``documents``; the largest ``doc_id`` of each group stays."""
    return group_copies(corpus_table(spark, root, "documents"))
