"""From raw documents to token ids: language check, exact and near de-duplication, source mix, encoding.

Each stage works on all that the one before kept, and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.bpe import encode_documents, vocabulary
from stallwise.llm.exact import drop_copies
from stallwise.llm.language import UNDETERMINED, identify, language_model
from stallwise.llm.mixing import take_documents
from stallwise.llm.simhash import drop_near_duplicates
from stallwise.llm.staging import corpus_table, staged, unused


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told, each with one: where ``lang`` is missing, the language found takes its place.

    Texts without letters go.  Where no label teaches a language, every text with a letter stays as it is.
    """
    model = language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = unused(docs, "_language"), unused(docs, "_score")
    found = identify(docs, model, lang_col=language, score_col=score)
    return (found.where(F.col(language) != UNDETERMINED).withColumn("lang", F.coalesce("lang", language))
            .select(*[f"`{c}`" for c in docs.columns]))


def one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return drop_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix to target weights takes them."""
    return take_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as arrays of token ids."""
    return encode_documents(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("source mix", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
