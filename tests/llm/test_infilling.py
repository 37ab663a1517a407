"""Rearranged texts against a version that cuts Python strings, and back again."""

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from conftest import data_dir
from stallwise.llm import infilling
from stallwise.llm.staging import corpus_table

# Made-up rows: null, empty, marks, parts of marks at possible cuts, characters of one to four bytes, a long text, a repeated and a missing id.
ODD = [(1, None), (2, ""), (3, "a"), (4, "has <S> inside"), (5, "<P<S<M>"), (6, "<" * 40), (7, "é漢🙂" * 50), (8, "S>P>M>" * 9), (9, "x🙂" * 200_000),
       (9, "x🙂" * 200_000), (None, "no id"), (10, "\x00\n\r\t|\\Q\\E$1"), (11, "🙂"), *[(100 + i, "añb" * i) for i in range(60)]]


def plain_version(i, text):
    text = text or ""
    digest = sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_and_restored(spark):
    table = [(r.doc_id + 1000, r.text) for r in corpus_table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]
    rows = [*ODD, *table]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(4)
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form")))
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in made.collect())
    assert got == Counter((i, *plain_version(i, t), t or "") for i, t in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
