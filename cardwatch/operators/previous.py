"""The previous transaction of the same customer, with its columns, at any skew.

A ``lag`` over a window partitioned by customer puts a hot customer in one
task.  Here rows are partitioned by (customer, time bucket): inside a bucket
the previous row comes from a running "last non-null" over earlier rows, and
the first row of a bucket takes the last row of the customer's previous
non-empty bucket from a small per-bucket summary (its size is bounded by the
time span, not by the number of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = "customer_id"
TXN = "transaction_id"


def with_previous(rows: DataFrame, columns: list[str], bucket_seconds: int = 3600,
                  prefix: str = "prev_", keys: list[str] | None = None) -> DataFrame:
    """Add ``prev_<col>`` for each column: the previous row by (timestamp, id) with the same keys.

    ``keys`` defaults to the customer.
    """
    keys = keys or [CUSTOMER]
    base = (rows.withColumn("_us", F.unix_micros("timestamp"))
            .withColumn("_b", F.floor(F.unix_seconds("timestamp") / bucket_seconds).cast("long")))
    carried = [TXN, "_us"] + [c for c in columns if c not in (TXN, "_us")]
    last_row = F.struct(*[F.col(c).alias(c) for c in carried])
    order_key = F.struct(F.col("_us"), F.col(TXN))
    summary = base.groupBy(*keys, "_b").agg(F.max_by(last_row, order_key).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b", F.lag("_last").over(by_bucket).alias("_prev_bucket"))

    within = (Window.partitionBy(*keys, "_b").orderBy("_us", TXN)
              .rowsBetween(Window.unboundedPreceding, -1))
    in_bucket = base.withColumn("_prev_row", F.last(last_row, ignorenulls=True).over(within))
    joined = in_bucket.join(summary, [*keys, "_b"], "left")
    prev = F.coalesce(F.col("_prev_row"), F.col("_prev_bucket"))
    return joined.select(*rows.columns, *[prev[c].alias(prefix + c) for c in carried if c != "_us"],
                         prev["_us"].alias(prefix + "micros"))
