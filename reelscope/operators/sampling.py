"""Uniform per-group samples that stay balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def per_group_sample(df: DataFrame, group: str, unit: str, k: int = 100, seed: int = 0,
                     salt_buckets: int = 64) -> DataFrame:
    """Exactly ``min(k, n)`` rows per ``group``, each distinct ``unit`` equally likely.

    Every unit gets a seeded hash key; the sample is the ``k`` smallest keys
    of its group.  The top-k runs in two steps: first within
    ``(group, salt)`` sub-groups, so a group holding a large share of the
    rows is spread over ``salt_buckets`` tasks, then over the at most
    ``k * salt_buckets`` survivors of each group.
    """
    keyed = df.withColumn("__key", F.xxhash64(F.lit(seed), F.col(unit)))
    keyed = keyed.withColumn("__salt", F.pmod(F.col("__key"), F.lit(salt_buckets)))
    order = [F.col("__key"), F.col(unit)]
    w1 = Window.partitionBy(group, "__salt").orderBy(*order)
    stage1 = keyed.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    stage2 = stage1.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k)
    return stage2.drop("__key", "__salt", "__r")
