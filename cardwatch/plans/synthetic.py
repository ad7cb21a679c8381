"""Jobs that make the synthetic training set from the cardholder ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import synthetic
from cardwatch.session import fresh_path, use_utc
from cardwatch.sources import tables

DEFAULT_TRANSACTIONS = 10_000


def generate_cardholders(spark: SparkSession, data_dir: str,
                         seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Synthetic attributes and risk for every cardholder id."""
    use_utc(spark)
    return synthetic.generate_cardholders(
        tables.cardholders(spark, data_dir).select("customer_id"), seed)


def score_cardholder_risk(spark: SparkSession, data_dir: str,
                          seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Rule-based risk score recomputed for the existing cardholders."""
    return synthetic.score_cardholder_risk(tables.cardholders(spark, data_dir),
                                           tables.cities(spark, data_dir), seed)


def sample_customers(spark: SparkSession, data_dir: str, n: int = DEFAULT_TRANSACTIONS,
                     seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """One cardholder per draw, uniformly with replacement."""
    return synthetic.sample_customers(tables.cardholders(spark, data_dir), n, seed)


def generate_transactions(spark: SparkSession, data_dir: str, n: int = DEFAULT_TRANSACTIONS,
                          seed: int = synthetic.DEFAULT_SEED,
                          as_of: str = synthetic.DEFAULT_AS_OF) -> DataFrame:
    """Unlabelled synthetic transactions for generated cardholders."""
    customers = generate_cardholders(spark, data_dir, seed)
    return synthetic.generate_transactions(customers, n, seed, as_of)


def label_fraud(spark: SparkSession, data_dir: str, seed: int = synthetic.DEFAULT_SEED,
                base_rate: float = synthetic.BASE_FRAUD_RATE) -> DataFrame:
    """Synthetic fraud labels for the labelled payments, from the four rules."""
    labelled = tables.labelled_payments(spark, data_dir).drop("is_fraud")
    return synthetic.label_fraud(labelled, tables.cardholders(spark, data_dir), seed,
                                 base_rate).select("transaction_id", "is_fraud")


def temporal_profile(spark: SparkSession, data_dir: str,
                     hour_weights: list[float] | None = None,
                     weekday_weights: list[float] | None = None,
                     seed: int = synthetic.DEFAULT_SEED,
                     as_of: str = synthetic.DEFAULT_AS_OF) -> DataFrame:
    """Labelled payments with times redrawn by hour and weekday weights."""
    use_utc(spark)
    return synthetic.temporal_profile(tables.labelled_payments(spark, data_dir), hour_weights,
                                      weekday_weights, seed, as_of)


def write_training_data(spark: SparkSession, data_dir: str, out_dir: str,
                        n: int = DEFAULT_TRANSACTIONS, seed: int = synthetic.DEFAULT_SEED,
                        base_rate: float = synthetic.BASE_FRAUD_RATE,
                        as_of: str = synthetic.DEFAULT_AS_OF) -> tuple[str, str]:
    """Write the synthetic customer table and labelled transaction table under ``out_dir``."""
    use_utc(spark)
    customers_path = os.path.join(out_dir, "customers")
    labelled_path = os.path.join(out_dir, "labelled_transactions")
    customers = generate_cardholders(spark, data_dir, seed)
    tables.write_table(customers, customers_path)
    written = spark.read.parquet(customers_path)
    txns = synthetic.generate_transactions(written, n, seed, as_of)
    tables.write_table(synthetic.label_fraud(txns, written, seed, base_rate), labelled_path)
    return customers_path, labelled_path


def generate_training_data(spark: SparkSession, data_dir: str, n: int = DEFAULT_TRANSACTIONS,
                           seed: int = synthetic.DEFAULT_SEED,
                           base_rate: float = synthetic.BASE_FRAUD_RATE,
                           as_of: str = synthetic.DEFAULT_AS_OF) -> DataFrame:
    """Generate and write the synthetic training set; return the labelled transactions."""
    _, labelled_path = write_training_data(spark, data_dir, fresh_path(spark, "training_data"),
                                           n, seed, base_rate, as_of)
    return spark.read.parquet(labelled_path)
