"""Tables that jobs on text corpora read, and those they write on their way."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sway.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_key(text: Column) -> Column:
    """Key of a text's content; null counts as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a new folder on shared storage.

    What follows doesn't compute ``df`` again, and no lost executor takes part of it away.
    """
    path = os.path.join(run_dir(df.sparkSession, "llm"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_vocabulary(name: str) -> str:
    """Path of a published vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
