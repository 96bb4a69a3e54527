"""Top-N per group.

``row_number`` over a window partitioned by the group and filtered to the first N
rows lets Spark plan a ``WindowGroupLimit`` before the exchange, so each map task
forwards at most N rows per group instead of every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``group`` by ``order`` and number them from 1.

    ``order`` must be a total order within a group so the ranking is deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
