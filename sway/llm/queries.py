"""Jobs over a folder of corpus tables, one per operator, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.llm import encoding, exact_dedup, inner_products, jaccard_join, language, near_dedup, packing, secrets, toxicity, warc
from sway.llm.storage import default_vocabulary, read_table
from sway.session import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded and decoded."""
    return encoding.token_digests(read_table(spark, folder, "documents"), default_vocabulary(WORD_VOCABULARY))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth of the ``embeddings`` among all of them."""
    return inner_products.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all ``documents``, with a ledger of its own."""
    return secrets.secret_report(read_table(spark, folder, "documents"), os.path.join(run_dir(spark, "llm"), "ledger"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"), os.path.join(run_dir(spark, "llm"), "archive"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), default_vocabulary(WORD_VOCABULARY))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from those with a known one."""
    return language.language_predictions(read_table(spark, folder, "documents"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all ``documents``."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicates among all ``documents``."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their shingles of three words."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))
