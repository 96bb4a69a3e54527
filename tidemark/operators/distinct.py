"""Distinct counts per group: exact, HyperLogLog++ and Bloom filter.

The exact count is Spark's distinct aggregate, planned as a partial aggregation on
(group, value) before the shuffle, so one busy value never lands whole in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import materialize

TASK_VALUES = 1 << 18  # values whose bits one task sorts


def exact_distinct(df: DataFrame, group: list[str], value: str, name: str = "uv") -> DataFrame:
    return df.groupBy(*group).agg(F.count_distinct(F.col(value)).alias(name))


def hll_distinct(df: DataFrame, group: list[str], value: str, name: str = "uv",
                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; sketches merge across partitions, so the estimate does
    not depend on how rows are split."""
    return df.groupBy(*group).agg(F.approx_count_distinct(F.col(value), rsd).alias(name))


def bloom_parameters(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits and hash functions of a Bloom filter sized for ``capacity`` items at
    false-positive rate ``fpp`` (the classic optimum)."""
    bits = math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_distinct(df: DataFrame, group: list[str], value: str, order: list[str],
                   name: str = "uv", capacity: int = 100_000, fpp: float = 0.01,
                   task_values: int = TASK_VALUES) -> DataFrame:
    """Count values a per-group Bloom filter has not seen, offered in ``order``.

    A value adds one when at least one of its bits was unset before its first offer,
    that is, when it is the earliest value (by first offer) among those setting one
    of its bits. So: first offer per (group, value); ``k`` bit positions each by
    double hashing; the earliest value per (group, bit); count distinct winners.
    Every step is a grouped aggregate; nothing holds a whole filter in one task.
    The count never exceeds the exact one. Each value has ``k`` rows then, so the first
    offers are written and counted, and dealt into tasks of about ``task_values`` values.
    """
    bits, k = bloom_parameters(capacity, fpp)
    v = F.col(value).cast("string")
    # First offer per (group, value); null values only mark that the group exists.
    spark = df.sparkSession
    # Written first, so that no task sorts for what made the offers and for their least at once.
    offers = materialize(spark, df.select(*dict.fromkeys([*group, value, *order])), "offers")
    first = materialize(spark, offers.groupBy(*group, value).agg(F.min(F.struct(*order)).alias("_first")), "first_offers")
    tasks = max(spark.sparkContext.defaultParallelism, -(-first.count() // task_values))
    # Both hashes are reduced first so the arithmetic stays far from 64-bit overflow.
    h1 = F.pmod(F.xxhash64(v), F.lit(bits))
    h2 = F.pmod(F.xxhash64(F.concat(v, F.lit("#2"))), F.lit(bits))
    # k plain expressions rather than a lambda over a sequence, so the positions
    # are computed in generated code instead of being interpreted per row.
    positions = F.array(*[F.pmod(h1 + F.lit(i).cast("bigint") * h2, F.lit(bits)) for i in range(k)])
    # A null value gets one null bit: it wins nothing but keeps its group in the
    # result (with 0), without a second pass to list the groups.
    bits = F.when(F.col(value).isNotNull(), F.array_distinct(positions)).otherwise(
        F.array(F.lit(None).cast("bigint")))
    per_bit = (first.repartition(tasks).withColumn("_bit", F.explode(bits)).repartition(tasks, *group, "_bit")
               .groupBy(*group, "_bit").agg(F.min_by(F.col(value), F.col("_first")).alias("_winner")))
    return per_bit.groupBy(*group).agg(F.count_distinct("_winner").cast("bigint").alias(name))
