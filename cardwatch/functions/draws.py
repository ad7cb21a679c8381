"""Deterministic random draws from row keys.

A draw is the first 8 hex digits of ``md5("<seed>:<salt>:<key>")`` divided by
2^32: uniform on [0, 1), independent across salts, and the same for a row
however the data is partitioned or how many executors run the job (unlike
``rand()``, which depends on partition layout).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform draw in [0, 1) for ``key`` under ``seed`` and ``salt``."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / TWO_TO_32


def uniform_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high] (both ends included)."""
    return (F.lit(low) + F.floor(uniform(seed, salt, key) * (high - low + 1))).cast("int")


def pick(values: list, seed: int, salt: str, key: Column) -> Column:
    """One element of ``values`` chosen uniformly."""
    index = F.floor(uniform(seed, salt, key) * len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def weighted_index(weights: list[float], u: Column) -> Column:
    """Index i with probability weights[i] / sum(weights), by inverse CDF on draw ``u``."""
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    expr = None
    acc = 0.0
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(i)) if expr is None else expr.when(u < acc, F.lit(i)))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def uuid_from(seed: int, salt: str, key: Column) -> Column:
    """A uuid-shaped id (8-4-4-4-12 hex digits) derived from the key."""
    h = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
