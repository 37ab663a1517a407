"""Mix sources so that each contributes its target share of words, evenly spread.

Each source's documents are shuffled and cut into blocks of equally many words.  A golden-ratio
sequence deals the mix's slots to sources in proportion to their targets, so every stretch
of the mix has nearly the right shares, and slot k of a source takes its k-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.llm.staging import WORD, corpus_table, staged, unused

WEIGHTS = (5.0, 2.0, 1.0)
#: Words the mix takes, as a multiple of all there are, and the most it takes of any source.
SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 1024
#: Rows that one window task orders; larger sources are ordered in several buckets.
ROWS_PER_BUCKET = 5_000
_CELLS = 1024
_GOLDEN = 0.6180339887498949


def running_total(rows: DataFrame, key: str, bucket: str, order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over earlier rows of the same key.

    ``bucket`` must rise with the order.  Sums of whole buckets are added first, so no task
    orders more than one bucket however large a key is.
    """
    sums = rows.groupBy(key, bucket).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, [key, bucket])
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("_offset"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source_no`` in code point order (null last), ``source_size`` and ``target``.

    Targets are in proportion to weight; what a source cannot supply within ``most`` times its
    size goes to the others.  The common level L with sum(min(cap, L * weight)) = wanted words is found by
    ordering sources by cap / weight.  Windows here order one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)]
    capped = numbered.withColumn("weight", weight).withColumn("cap", most * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    level = ((F.sum("cap").over(everything) * (share / most) - (F.sum("cap").over(by_ratio) - F.col("cap")))
             / (F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight")))
    levels = capped.withColumn("_level", level)
    fits = F.when(F.col("cap") >= F.col("_level") * F.col("weight") * (1 - 1e-12), F.col("_level"))
    return levels.select("source", "source_no", "source_size", "n_docs",
                         F.least("cap", F.coalesce(F.max(fits).over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def slot_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no``, and ``turn``, the slot's rank among those of its source.

    Slot t belongs to the source in whose stretch of the cumulative targets the fractional part of t
    times the golden ratio falls.  Stretches are matched by cells of equal width.  Turns beyond
    a source's need are left out; the few that a source lacks follow at the end.
    """
    order = Window.orderBy("source_no")
    total = F.sum("target").over(Window.partitionBy())
    upto = F.sum("target").over(order) / total
    stretches = (sources.where("target > 0").withColumn("_to", upto).withColumn("_from", F.coalesce(F.lag("_to").over(order), F.lit(0.0)))
                 .withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_from") * _CELLS), F.floor(F.col("_to") * _CELLS)))))
    point = (F.col("slot") + 0.5) * _GOLDEN % 1
    slots = sources.sparkSession.range(n_slots).select(F.col("id").alias("slot")).withColumn("_at", point).withColumn("_cell", F.floor(F.col("_at") * _CELLS))
    dealt = (slots.join(stretches.select("source_no", "turns", "_from", "_to", "_cell"), "_cell")
             .where("_at >= _from and _at < _to").select("slot", "source_no", "turns", F.lit(1).alias("_one"), F.floor(F.col("slot") / ROWS_PER_BUCKET).alias("_bucket")))
    ranked = staged(running_total(dealt, "source_no", "_bucket", ["slot"], "_one", "turn").select("slot", "source_no", "turn", "turns"), "mix-slots")
    have = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("_have"))
    lacking = (sources.join(have, "source_no", "left").withColumn("_have", F.coalesce("_have", F.lit(0))).where("turns > _have")
               .select("source_no", F.explode(F.sequence(F.col("_have"), F.col("turns") - 1)).alias("turn")))
    return ranked.where("turn < turns").select("slot", "source_no", "turn").unionByName(
        lacking.select((F.lit(n_slots) + F.col("turn")).alias("slot"), "source_no", "turn"))


def word_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id, source, size``: words of each text; null texts have none."""
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix(sized: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of documents given as ``id, source, size``, and its sources.

    The mix has a row for each piece of a document in each slot: ``slot, id, from_word, words``.
    Order depends on ids and ``seed`` alone, so reruns agree.  Sources of several passes repeat their
    blocks; no document is taken more often than the targets allow.  Rows that repeat an id are
    documents of their own, but share its name in the result.
    """
    sources = staged(source_targets(sized).withColumn("goal", F.round("target").cast("long"))
                     .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
                     .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(0))
                     .withColumn("turns", F.col("passes") * F.col("blocks") + F.ceil((F.col("goal") - F.col("passes") * F.col("source_size")) / block_words)),
                     "mix-sources")
    sums = sources.agg(F.sum("turns").alias("turns"), F.sum("n_docs").alias("docs")).first()
    schedule = slot_schedule(sources, sums["turns"] or 0)

    buckets = 1 + (sums["docs"] or 0) // ROWS_PER_BUCKET
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40))
    rows = (sized.where("size > 0").join(sources.select(F.col("source").alias("_source"), "source_no"), F.col("source").eqNullSafe(F.col("_source")))
            .select("id", "size", "source_no", draw.alias("_draw")).withColumn("_bucket", F.floor(F.col("_draw") * buckets / float(1 << 40))))
    placed = running_total(rows, "source_no", "_bucket", ["_draw", "id", "size"], "size", "begin")
    end = F.col("begin") + F.col("size")
    pieces = placed.select("id", "source_no", "begin", end.alias("end"),
                           F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    wanted = (schedule.join(sources.select("source_no", "source_size", "blocks", "goal"), "source_no")
              .withColumn("block", F.col("turn") % F.col("blocks"))
              .withColumn("stop", F.col("goal") - F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size"))
              .select("slot", "source_no", "block", "stop"))
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words, "stop")
    mixed = (pieces.join(wanted, ["source_no", "block"]).where(last > first)
             .select("slot", "id", (first - F.col("begin")).alias("from_word"), (last - first).alias("words")))
    return mixed, sources


def take_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: whole rows, repeated where the mix repeats them, all columns as they were.

    A document that the mix takes in part counts as taken whole; that concerns one document a source.
    """
    sized = staged(word_sizes(docs, id_col, text_col, source_col), "word-sizes")
    mixed, _ = mix(sized)
    size = sized.groupBy(F.col("id").alias("_id")).agg(F.max("size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    key, times, copy = (unused(docs, name) for name in ("_taken", "_times", "_copy"))
    copies = (mixed.groupBy("id").agg(F.sum("words").alias("_words")).join(size, F.col("id").eqNullSafe(F.col("_id")))
              .select(F.col("id").alias(key), F.ceil(F.col("_words") / (F.col("_size") * F.col("_rows"))).cast("int").alias(times)))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col(key)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times, copy))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of ``documents`` a mix to target weights takes.

    Rows that share an id, or have none, are documents of their own: a hash of the text and a number among
    equal rows tell them apart.
    """
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source", F.xxhash64("text").alias("hash"))
    among_equal = Window.partitionBy("id.doc_id", "id.hash").orderBy("source")
    sized = (word_sizes(docs.withColumn("id", F.struct("doc_id", "hash")), "id")
             .withColumn("id", F.struct("id.doc_id", "id.hash", F.row_number().over(among_equal).alias("copy"))))
    sized = staged(sized, "word-sizes")
    mixed, sources = mix(sized)
    taken = mixed.groupBy(F.col("id").alias("_id")).agg(F.sum("words").alias("taken"))
    per_source = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (sized.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).join(taken, F.col("id").eqNullSafe(F.col("_id")), "left")
            .select("id.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
