"""Joins of large fact tables to dimension tables.

A dimension whose row count was checked against a bound is broadcast, so the fact side
is never shuffled on a dimension key. That matters because dimension keys are skewed:
one tag can carry a tenth of all links and one organization a quarter of all responses.
Past the bound the join falls back to a salted shuffle join: each fact row gets a
deterministic salt from a hash of a unique column, and the dimension is replicated once
per salt value, so a hot key is spread over many tasks. The salt is a hash, not a
random number, so a recomputed task after an executor loss sends rows to the same place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS_CONF = "canvass.join.saltBuckets"
DEFAULT_SALT_BUCKETS = 32
_SALT = "_canvass_salt"


def salt_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SALT_BUCKETS_CONF, str(DEFAULT_SALT_BUCKETS)))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    broadcast: bool,
    salt_by: str | Column | None = None,
) -> DataFrame:
    """Join ``fact`` to a dimension on equal key columns.

    ``broadcast`` must come from a size check of the dimension (see
    ``SurveyTables.broadcastable``). ``dim`` must have unique keys for ``on`` so the
    salted variant returns the same rows as a plain join. ``salt_by`` names a unique
    (or near-unique) column of ``fact``; without it a plain shuffle join is used, with
    adaptive skew handling as the only protection.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if broadcast:
        return fact.join(F.broadcast(dim), keys, how)
    if salt_by is None:
        return fact.join(dim, keys, how)
    n = salt_buckets(fact)
    salt_col = F.col(salt_by) if isinstance(salt_by, str) else salt_by
    salted_fact = fact.withColumn(_SALT, F.pmod(F.xxhash64(salt_col), F.lit(n)).cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_fact.join(salted_dim, [*keys, _SALT], how).drop(_SALT)
