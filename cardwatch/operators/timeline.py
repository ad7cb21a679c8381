"""Per-customer timelines that scale past hot customers.

Serving features need, for every transaction, the customer's previous
transaction time and the count and sum of the customer's amounts over trailing
frames ``[s - length, s]`` (whole epoch seconds ``s``, same-second peers
included).  A window partitioned by customer alone would put a hot customer
(one cardholder may send a large share of all records) into a single task, and
a bounded range frame re-aggregates the frame for every row.

Here time is cut into buckets of ``bucket_seconds`` and the work is
partitioned by ``(customer, bucket)``:

* A frame of ``k`` buckets splits into the part of the current bucket up to
  ``s``, the ``k - 1`` whole buckets before it, and the tail of bucket
  ``b - k`` from ``s - length`` on.
* Whole buckets come from a small per-(customer, bucket) summary with a
  range frame over bucket numbers; its size is bounded by the time span, not
  by the number of transactions.
* The tail is found by copying every row, shifted by ``length``, into bucket
  ``b + k`` (a "halo" row): those copies with shifted time ``>= s`` are exactly
  the tail.  Both the current-bucket part and the halo part are running sums
  (unbounded-preceding frames), so each partition is one linear pass.
* The previous transaction is the last real row before it in the bucket, or
  else the latest row of the customer's previous non-empty bucket.

Amounts are summed as ``decimal(18,2)``, so sums are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import cents

CUSTOMER = "customer_id"
TXN = "transaction_id"

DAY = 86400
SERVING_FRAMES = (("24h", DAY), ("1month", 30 * DAY))


def customer_timeline(rows: DataFrame,
                      frames: tuple[tuple[str, int], ...] = SERVING_FRAMES,
                      bucket_seconds: int = 3600,
                      customer_attributes: DataFrame | None = None,
                      lifetime_totals: bool = False) -> DataFrame:
    """Add previous-row time and trailing-frame counts and sums to each row.

    ``rows`` needs ``customer_id``, ``transaction_id``, ``timestamp`` and
    ``amount``.  Adds ``prev_micros`` (epoch microseconds of the previous row
    by (timestamp, transaction_id), null for the first), and for each frame
    ``name``: ``frame_count_<name>`` (long) and ``frame_total_<name>`` (decimal).
    With ``lifetime_totals`` it also adds ``lifetime_count`` and
    ``lifetime_total`` over all of the customer's rows.  ``customer_attributes``
    (keyed by ``customer_id``) is left-joined through the bucket summary, so
    the large row side is never shuffled by customer alone.
    """
    width = bucket_seconds
    for name, length in frames:
        if length % width or length < width:
            raise ValueError(f"frame {name} must be a whole number of buckets")
    payload = rows.columns
    base = (rows
            .withColumn("_s", F.unix_seconds(F.col("timestamp")))
            .withColumn("_us", F.unix_micros(F.col("timestamp")))
            .withColumn("_b", F.floor(F.col("_s") / width).cast("long"))
            .withColumn("_amt", cents(F.col("amount"))))

    # Per (customer, bucket) summary; a hot customer has at most span / width rows here.
    summary = base.groupBy(CUSTOMER, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amt").alias("_tot"), F.max("_us").alias("_max_us"))
    by_bucket = Window.partitionBy(CUSTOMER).orderBy("_b")
    summary_cols = [F.lag("_max_us").over(by_bucket).alias("_prev_bucket_us")]
    for name, length in frames:
        if length // width == 1:
            summary_cols += [F.lit(None).cast("long").alias(f"_full_n_{name}"),
                             F.lit(None).cast("decimal(28,2)").alias(f"_full_tot_{name}")]
            continue
        whole = by_bucket.rangeBetween(-(length // width - 1), -1)
        summary_cols += [F.sum("_n").over(whole).alias(f"_full_n_{name}"),
                         F.sum("_tot").over(whole).alias(f"_full_tot_{name}")]
    if lifetime_totals:
        everything = Window.partitionBy(CUSTOMER)
        summary_cols += [F.sum("_n").over(everything).alias("lifetime_count"),
                         F.sum("_tot").over(everything).alias("lifetime_total")]
    summary = summary.select(CUSTOMER, "_b", *summary_cols)
    if customer_attributes is not None:
        summary = summary.join(customer_attributes, CUSTOMER, "left")

    # Real rows plus one shifted halo copy per frame, made by one explode so the
    # input is read once and shuffled once by (customer, bucket).  Halo copies
    # carry only what the frames need; their other columns are null.
    shifts = [(0, 0, 0)] + [(i + 1, length // width, length)
                            for i, (_, length) in enumerate(frames)]
    copies = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(db).cast("long").alias("db"),
                 F.lit(dt).cast("long").alias("dt"))
        for k, db, dt in shifts]))
    exploded = base.select(*payload, "_b", "_s", "_us", "_amt", copies.alias("_x"))
    own = F.col("_x.kind") == 0
    expanded = exploded.select(
        *[F.col(c) if c == CUSTOMER else F.when(own, F.col(c)).alias(c) for c in payload],
        (F.col("_b") + F.col("_x.db")).alias("_b"), (F.col("_s") + F.col("_x.dt")).alias("_t"),
        F.when(own, F.col("_us")).alias("_us"), "_amt", F.col("_x.kind").alias("_kind"))

    in_bucket = Window.partitionBy(CUSTOMER, "_b")
    before = in_bucket.orderBy("_t", "_us", TXN).rowsBetween(Window.unboundedPreceding, -1)
    is_real = F.col("_kind") == 0
    expanded = expanded.withColumn(
        "_prev_in_bucket", F.last(F.when(is_real, F.col("_us")), ignorenulls=True).over(before))

    by_time = in_bucket.orderBy("_t")
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    whole_part = by_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0)
    part_cols = [
        F.sum(F.when(is_real, 1).otherwise(0)).over(upto).alias("_real_n"),
        F.coalesce(F.sum(F.when(is_real, F.col("_amt"))).over(upto), zero).alias("_real_tot"),
    ]
    for i, (name, _) in enumerate(frames):
        is_halo = F.col("_kind") == i + 1
        n = F.when(is_halo, 1).otherwise(0)
        amt = F.when(is_halo, F.col("_amt"))
        part_cols += [
            (F.sum(n).over(whole_part) - F.coalesce(F.sum(n).over(earlier), zero))
            .alias(f"_tail_n_{name}"),
            (F.coalesce(F.sum(amt).over(whole_part), zero)
             - F.coalesce(F.sum(amt).over(earlier), zero)).alias(f"_tail_tot_{name}"),
        ]
    computed = expanded.select("*", *part_cols).where(is_real)

    joined = computed.join(summary, [CUSTOMER, "_b"], "left")
    out_cols = [F.col(c) for c in payload]
    out_cols.append(F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_us")).alias("prev_micros"))
    for name, _ in frames:
        out_cols += [
            (F.coalesce(F.col(f"_full_n_{name}"), zero) + F.col(f"_tail_n_{name}")
             + F.col("_real_n")).cast("long").alias(f"frame_count_{name}"),
            (F.coalesce(F.col(f"_full_tot_{name}"), zero) + F.col(f"_tail_tot_{name}")
             + F.col("_real_tot")).alias(f"frame_total_{name}"),
        ]
    extra = []
    if lifetime_totals:
        extra += ["lifetime_count", "lifetime_total"]
    if customer_attributes is not None:
        extra += [c for c in customer_attributes.columns if c != CUSTOMER and c not in payload]
    return joined.select(*out_cols, *[F.col(c) for c in extra])
