"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import shared_folder
from cardwatch.sources.tables import table_path

#: Most rows of ids and digests (48 bytes each at most) that are sent to every executor.
BROADCAST_IDS = 250_000

#: Runs of characters other than space and the controls from tab to return.
BLANKS = r"[ \t-\r]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus with the schema its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and read it from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def ids_side(ids: DataFrame) -> DataFrame:
    """A saved table of ids for a join: broadcast when its counted size is small.

    Beyond ``BROADCAST_IDS`` rows the join shuffles both sides instead.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.when(text.rlike("[A-Z]"),
                  F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
                  ).otherwise(text)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    pieces = F.split(text, BLANKS)
    edges = ((F.element_at(pieces, 1) == "").cast("long")
             + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long"))
    return F.coalesce(F.size(pieces) - edges, F.lit(0)).cast("long")
