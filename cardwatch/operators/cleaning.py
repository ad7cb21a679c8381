"""Payment payloads: parse, validate, trim and keep the latest copy per id.

Validation runs before deduplication, so an invalid newer copy never hides a
valid older one.  Trimming runs before deduplication as well, so ids that
differ only by padding are one transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.columns import parse_event_time, trim_spaces
from cardwatch.sources.messages import utf8_text

# The fixed payload schema: unknown keys are ignored, missing ones are null.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("transaction_city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]
TRIMMED_FIELDS = ["transaction_id", "merchant_category", "device_type", "transaction_city"]

CLEAN_COLUMNS = ["transaction_id", "timestamp", "customer_id", "amount", "merchant_category",
                 "device_type", "transaction_city", "latitude", "longitude"]

# Validation outcomes, in the order the rules are applied.
OUTCOMES = ["not_json", "missing_transaction_id", "bad_timestamp", "bad_amount",
            "missing_customer_id", "valid"]


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    It is read as the first of two elements of an array, with its own hash as the second.  A
    second value, trailing text or a bracket that closes the array early moves the hash away.
    """
    mark = F.xxhash64(text).cast("string")
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce(text.rlike(r"^\s*\{[\s\S]*\}\s*$") & (F.size(inside) == 2) & (F.get(inside, F.lit(1)) == mark),
                      F.lit(False))


def parse_payload(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the message value against the fixed payload schema.

    Adds ``is_object`` and the nine payload fields (``timestamp`` still text as
    ``timestamp_text``).  Columns named in ``keep`` are carried along.

    The parse result passes through a one-row ``inline``: filters on the parsed
    fields then stay above the generator, so each value is parsed once instead
    of once more for every pushed-down predicate.
    """
    text = utf8_text(F.col("value"))
    carried = [F.col(c) for c in (keep or [])]
    parsed = messages.select(*carried, F.inline(F.array(F.struct(
        is_json_object(text).alias("is_object"),
        F.from_json(text, PAYLOAD_SCHEMA).alias("_p")))))
    return parsed.select(
        *carried, "is_object",
        *[F.col("_p")[f].alias("timestamp_text" if f == "timestamp" else f)
          for f in PAYLOAD_FIELDS])


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Label each parsed record with the first validation rule it fails, else 'valid'."""
    event_time = parse_event_time(F.col("timestamp_text"))
    amount_ok = (F.col("amount").isNotNull() & ~F.isnan(F.col("amount"))
                 & (F.col("amount") > 0)
                 & (F.col("amount") < F.lit(float("inf"))))
    return parsed.withColumn("timestamp", event_time).withColumn(
        "outcome",
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("transaction_id").isNull(), "missing_transaction_id")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(~amount_ok, "bad_amount")
        .when(F.col("customer_id").isNull(), "missing_customer_id")
        .otherwise("valid"))


def valid_trimmed(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid rows, trimmed, one per landed record, before deduplication."""
    checked = with_outcome(parsed).where(F.col("outcome") == "valid")
    return checked.select(
        *[F.col(c) for c in (keep or [])],
        *[trim_spaces(F.col(c)).alias(c) if c in TRIMMED_FIELDS else F.col(c)
          for c in CLEAN_COLUMNS])


def latest_copy_order() -> list[Column]:
    """Which copy of a transaction wins: latest time, larger amount, then smallest fields."""
    return [F.col("timestamp").desc(), F.col("amount").desc(),
            F.col("customer_id").asc_nulls_first(), F.col("merchant_category").asc_nulls_first(),
            F.col("device_type").asc_nulls_first(), F.col("transaction_city").asc_nulls_first(),
            F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first()]


def keep_latest(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per key: the first under ``latest_copy_order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with many copies ships at most one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*latest_copy_order())
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def clean_transactions(messages: DataFrame) -> DataFrame:
    """Parse, validate, trim and deduplicate payment records into transactions."""
    return keep_latest(valid_trimmed(parse_payload(messages))).select(*CLEAN_COLUMNS)
