"""The typed input contract of the fraud models.

Features are selected by name in model order, nulls and NaN become 0 (so an
unknown customer scores with age, limit and risk 0), and the gap, limit and
risk are doubles.  A missing or wrongly typed input fails fast instead of
producing a silently shifted feature vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.features import MODEL_INPUTS

# Input types expected from the feature table.
INPUT_TYPES = {
    "hour": T.IntegerType(), "weekday": T.IntegerType(), "is_weekend": T.IntegerType(),
    "is_night_txn": T.IntegerType(), "is_business_hours": T.IntegerType(),
    "time_diff_from_last_txn": T.LongType(), "is_rapid_txn": T.IntegerType(),
    "customer_txn_count_24h": T.LongType(), "customer_total_amount_24h": T.DoubleType(),
    "customer_avg_amount_24h": T.DoubleType(), "amount": T.DoubleType(),
    "amount_over_avg24h": T.DoubleType(), "is_high_amount": T.IntegerType(),
    "is_very_high_amount": T.IntegerType(), "exceeds_monthly_limit": T.IntegerType(),
    "is_unusual_spending": T.IntegerType(), "risk_amount_interaction": T.DoubleType(),
    "is_young_customer": T.IntegerType(), "is_senior_customer": T.IntegerType(),
    "customer_age": T.IntegerType(), "customer_monthly_limit": T.IntegerType(),
    "risk_score": T.IntegerType(),
}

# Inputs handed to the model as doubles.
AS_DOUBLE = {"time_diff_from_last_txn", "customer_monthly_limit", "risk_score"}


class ModelInputError(ValueError):
    """The feature table does not satisfy the model's input contract."""


def check_model_inputs(df: DataFrame, names: list[str] | None = None) -> None:
    """Raise ModelInputError when an input column is missing or has the wrong type.

    Integral inputs may arrive as int or long and fractional ones as double
    (training features carry a fractional gap).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in names or MODEL_INPUTS:
        if name not in fields:
            problems.append(f"missing input column {name}")
            continue
        expected, actual = INPUT_TYPES.get(name), fields[name]
        allowed = (T.IntegerType, T.LongType)
        if isinstance(expected, T.DoubleType) or name in AS_DOUBLE:
            allowed += (T.DoubleType,)
        if expected is not None and not isinstance(actual, allowed):
            problems.append(f"input {name} has type {actual.simpleString()}, "
                            f"expected {expected.simpleString()}")
    if problems:
        raise ModelInputError("; ".join(problems))


def _filled(name: str, data_type: T.DataType):
    col = F.col(name)
    if isinstance(data_type, T.DoubleType) or name in AS_DOUBLE:
        col = col.cast("double")
        return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col).alias(name)
    return F.coalesce(col, F.lit(0).cast(data_type)).alias(name)


def model_inputs(df: DataFrame, names: list[str] | None = None,
                 key: str = "transaction_id", carry: list[str] | None = None) -> DataFrame:
    """Key, the columns of ``carry`` and the model inputs in order, null/NaN as 0, typed for the model."""
    names = names or MODEL_INPUTS
    check_model_inputs(df, names)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(F.col(key), *(carry or []), *[_filled(n, INPUT_TYPES.get(n, types[n])) for n in names])
