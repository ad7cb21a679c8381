"""Structured Streaming jobs over the payment log and the score log.

Each job reads its source as a stream, writes an append-only Parquet table
with a checkpoint, and runs with ``trigger(availableNow=True)``: it processes
whatever has arrived and stops, and a later run (or a restart after a
failure) resumes from the checkpoint without repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators import cleaning
from cardwatch.session import path_exists
from cardwatch.sources.messages import decode_messages
from cardwatch.streaming.sources import job_folder, run_available, table_stream

LATENESS_SECONDS = 7 * 86400


def _append(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    output = os.path.join(folder, "output")
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", os.path.join(folder, "checkpoint"))
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer.start(output))
    return output


def _updates(df: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Run an aggregating stream in update mode; return the latest row per key.

    Each micro-batch writes the groups it changed under its own batch id
    (overwritten on replay, so a restarted batch does not double count), and
    the table reads the newest version of each group.  Unlike append mode,
    groups whose event-time window has not closed yet are visible too.
    """
    updates = os.path.join(folder, "updates")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch_id={batch_id}"))

    run_available(df.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", os.path.join(folder, "checkpoint"))
                  .trigger(availableNow=True).start())
    spark = df.sparkSession
    if not path_exists(spark, updates):
        return spark.createDataFrame([], df.schema)
    versions = spark.read.parquet(updates)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (versions.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .select(*df.columns))


def ingest_messages(spark: SparkSession, source: str, version: int = 1) -> DataFrame:
    """Land log records as UTF-8 text key and value, exactly once across runs."""
    folder = job_folder(spark, "ingest_messages", source, version)
    output = _append(decode_messages(table_stream(spark, source, "payment_messages")), folder)
    return spark.read.schema("key string, value string").parquet(output)


def validation_counts(spark: SparkSession, source: str, version: int = 1) -> DataFrame:
    """Records per validation outcome per hour of arrival (append time).

    Each increment writes its own counts and reading adds them up, so records that
    land late are counted however old they are.
    """
    folder = job_folder(spark, "validation_counts", source, version)
    records = table_stream(spark, source, "payment_messages").withColumnRenamed(
        "timestamp", "appended_at")
    checked = cleaning.with_outcome(cleaning.parse_payload(records, keep=["appended_at"]))
    hourly = [F.window("appended_at", "1 hour")["start"].alias("window_start"), F.col("outcome")]
    output = os.path.join(folder, "counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*hourly).agg(F.count(F.lit(1)).alias("records"))
         .write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}")))

    run_available(checked.writeStream.foreachBatch(per_batch)
                  .option("checkpointLocation", os.path.join(folder, "checkpoint"))
                  .trigger(availableNow=True).start())
    schema = "window_start timestamp, outcome string, records long"
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(output).groupBy("window_start", "outcome")
            .agg(F.sum("records").alias("records")))


def score_trend(spark: SparkSession, source: str, version: int = 1) -> DataFrame:
    """Hourly scores, null scores, flags and mean probability per model version."""
    folder = job_folder(spark, "score_trend", source, version)
    scores = (table_stream(spark, source, "model_scores")
              .withWatermark("scored_at", "1 hour")
              .dropDuplicates(["transaction_id", "model_version", "scored_at"]))
    p = F.col("fraud_probability")
    trend = (scores.groupBy(F.window("scored_at", "1 hour"), "model_version").agg(
        F.count(F.lit(1)).alias("scores"), F.count_if(p.isNull()).alias("null_scores"),
        F.count_if(p >= F.col("threshold_used")).alias("flagged"),
        F.avg(p).alias("mean_probability"))
        .select("model_version", F.col("window.start").alias("window_start"), "scores",
                "null_scores", "flagged", "mean_probability"))
    return _updates(trend, folder, ["model_version", "window_start"])


def _first_per_key(stream: DataFrame, folder: str, key: str, order: list, event_col: str,
                   columns: list[str], retention_seconds: int | None = None) -> DataFrame:
    """Emit, once per key, the first row in ``order``; keys seen in earlier batches are skipped.

    Each micro-batch keeps its first row per key (``row_number() == 1``, with
    a partial limit before the shuffle), drops keys already in the seen-keys
    table and appends the rest.  The seen-keys table is partitioned by event
    date; with a retention, keys older than the latest earlier event time
    minus the retention are no longer read (partition pruning keeps the
    anti-join bounded).  A replayed batch reads only keys of earlier batches
    and overwrites its own output, so it emits the same rows again, not more.
    """
    output = os.path.join(folder, "output")
    seen_path = os.path.join(folder, "seen")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Schemas are given: an increment without such rows leaves no file to take them from.
        fields = batch.select(*columns, F.col(event_col).alias("_event")).schema
        seen_fields = batch.select(key, F.col(event_col).alias("_event")).schema.add(
            "batch_id", "long").add("_date", "date")
        w = Window.partitionBy(key).orderBy(*order)
        firsts = (batch.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .drop("_r"))
        if path_exists(spark, seen_path):
            seen = spark.read.schema(seen_fields).parquet(seen_path).where(F.col("batch_id") < batch_id)
            if retention_seconds is not None:
                latest = seen.agg(F.max("_event")).first()[0]
                if latest is not None:
                    since = F.lit(latest) - F.expr(f"INTERVAL {retention_seconds} SECONDS")
                    seen = seen.where((F.col("_date") >= F.to_date(since))
                                      & (F.col("_event") >= since))
            firsts = firsts.join(seen.select(key).distinct(), key, "left_anti")
        firsts = firsts.select(*columns, F.col(event_col).alias("_event"))
        done = os.path.join(output, f"batch_id={batch_id}")
        firsts.write.mode("overwrite").parquet(done)
        written = spark.read.schema(fields).parquet(done)
        (written.select(key, "_event", F.to_date("_event").alias("_date"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy("_date")
         .parquet(os.path.join(seen_path, f"b={batch_id}")))

    run_available(stream.writeStream.foreachBatch(per_batch)
                  .option("checkpointLocation", os.path.join(folder, "checkpoint"))
                  .trigger(availableNow=True).start())
    spark = stream.sparkSession
    if not path_exists(spark, output):
        return spark.createDataFrame([], stream.select(*columns).schema)
    return spark.read.schema(stream.select(*columns).schema).parquet(output).select(*columns)


ALERT_COLUMNS = ["transaction_id", "model_version", "fraud_probability", "threshold_used",
                 "scored_at"]


def alerts(spark: SparkSession, source: str, version: int = 1) -> DataFrame:
    """One alert per transaction: its first score at or above the version's threshold."""
    folder = job_folder(spark, "alerts", source, version)
    alerting = (table_stream(spark, source, "model_scores")
                .where(F.col("fraud_probability").isNotNull()
                       & (F.col("fraud_probability") >= F.col("threshold_used"))))
    return _first_per_key(alerting, folder, "transaction_id",
                          [F.col("scored_at").asc(), F.col("model_version").asc()],
                          "scored_at", ALERT_COLUMNS)


ARRIVAL = ["appended_at", "partition", "offset"]


def dedup_transactions(spark: SparkSession, source: str, version: int = 1) -> DataFrame:
    """Valid transactions, keeping the first copy of each id that arrives.

    Ids are remembered for 7 days from their arrival.
    """
    folder = job_folder(spark, "dedup_transactions", source, version)
    records = table_stream(spark, source, "payment_messages").withColumnRenamed(
        "timestamp", "appended_at")
    valid = cleaning.valid_trimmed(cleaning.parse_payload(records, keep=ARRIVAL), keep=ARRIVAL)
    return _first_per_key(valid, folder, "transaction_id", [F.col(c).asc() for c in ARRIVAL],
                          "appended_at", cleaning.CLEAN_COLUMNS, retention_seconds=LATENESS_SECONDS)
