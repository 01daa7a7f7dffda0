"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  :func:`run`
writes every stage's result as Parquet below the session's shared checkpoint
folder and hands the written copy to the next stage, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import language, packing, quality
from carewatch.llm.bpe import ship_tokenizer
from carewatch.llm.near_duplicates import near_duplicate_groups
from carewatch.llm.repeated_passages import remove_repeats
from carewatch.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column ``row`` of all others, so that a stage's own columns clash with none."""
    return docs.select(F.struct(F.lit(True).alias("_"), *(c for c in docs.columns if c != "text")).alias("row"), "text")


def _together(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`_apart`; ``n_chars`` follows a changed text."""
    columns = {c: F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType) if c == "n_chars" else F.col("row")[c] for c in docs.columns}
    return apart.select(*(column.alias(c) for c, column in columns.items()))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in a language that labelled ones are in, and label those without one; texts that are NULL or without letters go.

    If no document is labelled, all texts with letters stay.
    """
    trees = language.train(docs, find_unknown=True)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_apart(docs), trees).where(F.col("lang_pred") != language.UNDETERMINED)
    return _together(found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))), docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that break a quality rule, and documents that the rules reject."""
    # Written before it is filtered: else the optimizer copies all rules into the filter.
    judged = materialize(quality.judge(_apart(docs)).select("row", F.col("cleaned").alias("text"), "kept"))
    return _together(judged.where("kept"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates; rows without an id go."""
    groups = near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus; documents of which nothing is left and rows without an id go.

    A character that is removed in part is removed whole.
    """
    cleaned = remove_repeats(docs).where((F.col("n_removed") < F.col("n_bytes")) | (F.col("n_bytes") == 0))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string"))
    return _together(cleaned.select(F.col("row").withField("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).alias("row"), text.alias("text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens; one row, with its token ids, per document or piece of one."""
    return packing.pack(docs, ship_tokenizer(spark), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("quality rules", clean_lines),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
