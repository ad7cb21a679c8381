"""Count the tokens of documents in flat token files that have no index.

A token file is a run of little-endian 16-bit ids in which a separator ends every
document.  Files are cut into blocks of equal size, and every task searches its blocks for
separators at once.  A prefix scan over the few numbers that each block reports then gives
every document its place in the file and joins the parts of those that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import saved

#: Bytes of a block.
BLOCK = 8 << 20


def _search(separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                # Hadoop's name for local files has one slash, Arrow's has three.
                path = block["file"].replace("file:/", "file:///", 1) if block["file"].startswith(
                    "file:/") and not block["file"].startswith("file:///") else block["file"]
                system, path = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
                with system.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(block["size"], block["start"]), "<u2")
                ends = np.flatnonzero(tokens == separator)
                yield pa.record_batch({
                    "file": pa.array([block["file"]]), "block": pa.array([block["block"]], pa.int64()),
                    "size": pa.array([len(tokens)], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64()))})
    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, block_bytes: int = BLOCK) -> DataFrame:
    """One row per document of the token files in ``folder``: file, document, start, n_tokens.

    ``document`` counts from 0 within the file and ``start`` is its first token.  The
    separator is not counted.  Two separators in a row enclose an empty document.  Tokens
    after the last separator are a last document without an end.  An empty folder gives no
    rows.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length")
    at = F.col("block") * block_bytes
    blocks = (files.where("length > 1").select("file", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
        .select("file", "block", at.alias("start"),
                F.least(F.lit(block_bytes), F.col("length") - at).cast("long").alias("size"))
        .repartition("file", "block"))
    found = saved(blocks.mapInArrow(_search(separator), "file string, block long, size long, ends array<long>"))

    # One narrow row per block: what lies before it in the file.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.coalesce(F.sum("size").over(before), F.lit(0))
    last = F.when(F.col("n") > 0, tokens + F.col("last"))
    scan = (found.select("file", "block", "size", F.size("ends").alias("n"),
                         F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
            .withColumn("tokens", tokens).withColumn("last", last)
            .select("file", "block", "tokens", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                    F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open")))
    ended = (found.join(scan, ["file", "block"])
             .select("file", "tokens", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
             .select("file", (F.col("documents") + F.col("i")).alias("document"),
                     (F.when(F.col("i") == 0, F.col("open")).otherwise(
                         F.col("tokens") + F.get("ends", F.col("i") - 1)) + 1).alias("start"),
                     (F.col("tokens") + F.col("end")).alias("end")))
    rest = (found.join(scan, ["file", "block"]).groupBy("file").agg(
        F.max(F.col("tokens") + F.col("size")).alias("end"), F.sum(F.size("ends")).cast("long").alias("document"),
        F.max(F.greatest("open", F.coalesce(F.col("tokens") + F.array_max("ends"), F.lit(-1)))).alias("open"))
        .select("file", "document", (F.col("open") + 1).alias("start"), "end").where("start < end"))
    return ended.unionByName(rest).select("file", "document", "start",
                                          (F.col("end") - F.col("start")).alias("n_tokens"))
