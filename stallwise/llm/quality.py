"""Document quality from rules that vote, weighed by how far they can be trusted.

Each rule looks at one property of a text and votes for good (1), for bad (-1)
or abstains (0).  Expectation-maximisation over the vote patterns of the whole
corpus estimates how accurate each rule is, without any labelled document, and
gives every document a probability of being good.  Everything runs in Spark's
own expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.staging import WORD, corpus_table, staged

#: Each rule: the measured property, the bound up to which it votes good, the bound from which it votes bad.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.02, 0.15),
    "letters": ("1 - n_letters / (word_chars + 1)", 0.07, 0.2),
    "letterless_words": ("n_letterless / n_words", 0.05, 0.25),
    "shouting": ("n_capitals / (word_chars + 1)", 0.12, 0.35),
    "exclaiming": ("n_exclaimed / n_words", 0.02, 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.15, 0.4),
    "repeated_lines": ("n_dup_lines / n_lines", 0.02, 0.25),
    "stutter": ("n_stutters / n_words", 0.04, 0.2),
    "word_length": ("abs(word_chars / n_words - 5.5)", 1.5, 2.0),
}
MIN_WORDS = 50
ROUNDS = 12


def _repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are compared by 64-bit hash within one text.  Sorting them brings
    equal ones together, so the work is n log n in the length of the text.
    """
    def covered(ordered: Column) -> Column:
        twin = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))
        places = F.sort_array(F.transform(twin, lambda w: w["i"]))
        step = F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")))
        return step["n"]

    # Binding the sorted windows to a lambda variable has them computed once.
    windows = F.arrays_zip(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                           F.slice(words, 3, F.greatest(F.size(words), F.lit(1))))
    hashed = F.transform(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))
    return F.transform(F.array(F.sort_array(hashed)), covered)[0]


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and the counts that the rules read.  A null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    only = lambda chars: F.length(F.regexp_replace("_text", f"[^{chars}]+", ""))
    return split.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        only(r"\p{L}").cast("long").alias("n_letters"),
        F.regexp_count("_text", F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])")).cast("long").alias("n_letterless"),
        only(r"\p{Lu}").cast("long").alias("n_capitals"),
        only("!").cast("long").alias("n_exclaimed"),
        F.regexp_count("_text", F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++(?=\1(?![^\x20\x09-\x0D]))"))
        .cast("long").alias("n_stutters"),
    )


def votes(measures: DataFrame, rules: dict[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """``measures`` with one column ``vote_<rule>`` per rule: 1 good, -1 bad, 0 abstains (also without words)."""
    def vote(measure: str, good: float, bad: float) -> Column:
        return F.when(F.expr(f"{measure} <= {good}"), 1).when(F.expr(f"{measure} >= {bad}"), -1).otherwise(0)
    # Without words there is nothing to divide by, and nothing to vote on.
    return measures.withColumns({f"vote_{k}": F.when(F.col("n_words") > 0, vote(*rule)).otherwise(0) for k, rule in rules.items()})


def _log_odds(rules: list[str], accuracy: dict[str, tuple[float, float]], prior: float) -> Column:
    """Log odds of good, given what each rule votes: accuracy holds P(votes good | good) and P(votes bad | bad)."""
    from math import log

    odds = F.lit(log(prior / (1 - prior)))
    for rule in rules:
        right, wrong = accuracy[rule]
        v = F.col(f"vote_{rule}")
        odds = odds + F.when(v == 1, log(right / (1 - wrong))).when(v == -1, log((1 - right) / wrong)).otherwise(0.0)
    return odds


def estimate_accuracies(voted: DataFrame, rules: list[str], rounds: int = ROUNDS) -> tuple[dict[str, tuple[float, float]], float]:
    """Each rule's accuracy on good and on bad documents, and the share of good ones.

    Expectation-maximisation over vote patterns: documents with equal votes are
    counted together first, so each round reads at most ``3 ** len(rules)`` rows
    however large the corpus is, and only the estimates reach the driver.  A bad
    document passes most rules, so accuracy on bad ones may be low; it stays above the rule's rate of
    false alarms, which keeps the two classes from changing places.
    """
    columns = [f"vote_{r}" for r in rules]
    patterns = staged(voted.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    accuracy, prior = {r: (0.98, 0.3) for r in rules}, 0.8
    for _ in range(rounds):
        weighed = patterns.withColumn("p", 1 / (1 + F.exp(-_log_odds(rules, accuracy, prior))))
        good, bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        sums = weighed.agg(
            F.sum(good).alias("good"), F.sum("n").alias("n"),
            *[F.sum(F.when(F.col(f"vote_{r}") == v, part)).alias(f"{r}{v}{name}")
              for r in rules for v in (1, -1) for name, part in (("g", good), ("b", bad))]).first()
        if not sums["n"]:
            break
        rate = lambda hits, misses, expected: ((hits or 0) + expected) / ((hits or 0) + (misses or 0) + 1)
        for r in rules:
            right = min(0.999, rate(sums[f"{r}1g"], sums[f"{r}-1g"], 0.98))
            accuracy[r] = right, min(0.999, max(2 * (1 - right), rate(sums[f"{r}-1b"], sums[f"{r}1b"], 0.3)))
        before, prior = prior, min(0.95, max(0.05, sums["good"] / sums["n"]))
        if abs(prior - before) < 1e-4:
            break
    return accuracy, prior


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: measures, votes, ``quality`` (probability of being good) and ``kept``.

    ``base_failed`` marks texts of under 50 words or with more than half of their words in repeated
    three-word windows; these are never kept.  Repeated rows are judged alike; an empty table gives no rows.
    """
    measures = staged(text_measures(docs, id_col, text_col), "text-measures")
    voted, rules = votes(measures), list(RULES)
    accuracy, prior = estimate_accuracies(voted, rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-_log_odds(rules, accuracy, prior)))
    return (voted.withColumn("quality", quality).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every text of ``documents`` by voting rules."""
    return judge(corpus_table(spark, root, "documents"))
