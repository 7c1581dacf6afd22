"""Helpers shared by the text operators: column expressions, folders and size checks."""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.sources.tables import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One text table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, with a null text as the empty text. Taking these two
    first keeps any other column of the input, whatever its name, out of the way."""
    return docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, so that later steps, and tasks repeated after
    the loss of an executor, read it instead of computing it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``rows`` rows; a larger one is
    joined by a shuffle. ``df`` should be saved or cheap, for it is counted first."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
