"""A text corpus made ready for training: five stages, each written as Parquet and read by the next.

Documents without a recognisable language go, one document of each group of near copies stays, documents with benchmark
passages go, secrets are masked, and what is left is encoded for a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, decontaminate, language_id, secret_scan, simhash
from tidewater.llm.components import store
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised.

    The classifier learns from the labels of these documents.  Texts that are null or lack letters go; a text that mixes
    two languages is ambiguous but stays.
    """
    guess = language_id.language_of(spark, language_id.train(docs), F.col("text"))
    return docs.where(guess["lang_pred"] != language_id.UNKNOWN)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, a null id being larger than any other.

    Ids may be missing or repeat, so rows are told apart by a key of their own, written with them under a name that no
    column has.
    """
    row_key = "row_key" + "_" * max(map(len, docs.columns))
    keyed = store(docs.withColumn(row_key, F.monotonically_increasing_id()), f"{run_folder(spark, 'near-copies')}/rows")
    groups = simhash.near_duplicates(keyed.select(F.col(row_key).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row_key), "component_id").join(keyed.select(row_key, "doc_id"), row_key)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row_key)).alias("first"))
    return keyed.join(first.select(f"first.{row_key}"), row_key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` counted anew."""
    clean = secret_scan.without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns) if "n_chars" in docs.columns else clean


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    ids = byte_bpe.token_ids(spark, F.col("text"), byte_bpe.default_ranks())
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{folder}/stage-{i}")
    return docs
