"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes share a ring of ``CELLS`` cells. A key goes to the next virtual
node clockwise. Every shard has a capacity; keys beyond it continue clockwise to the
next virtual node whose shard still has room. Capacities add up to the number of rows
and differ by one at most, so row counts do too, while most keys stay where the plain
ring puts them.

Rows are counted per cell, and the overflow is worked out on ranges of keys between
virtual nodes, never row by row. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

CELLS = 1 << 16
_BITS = 48  # 64-bit hash to a cell


def _cell(*key) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(*key), _BITS)


def virtual_nodes(spark: SparkSession, shards: int, per_shard: int) -> DataFrame:
    """(node, shard): each node's cell; where several meet, the lowest shard has it."""
    ids = spark.range(shards * per_shard).select((F.col("id") % shards).cast("int").alias("shard"),
                                                 _cell(F.lit("node"), F.col("id")).alias("node"))
    return ids.groupBy("node").agg(F.min("shard").alias("shard"))


def _next_node(spark: SparkSession, at: DataFrame, position: str, nodes: DataFrame, inclusive: bool) -> DataFrame:
    """``at`` plus the next node clockwise of ``position`` (or the node there, if
    ``inclusive``) and its shard. One window over both, so nothing is paired up."""
    first = F.lit(0 if inclusive else 1)
    marks = nodes.select(F.col("node").alias(position), F.struct("node", "shard").alias("_to"), (1 - first).alias("_tie"))
    both = at.withColumns({"_to": F.lit(None).cast("struct<node:bigint,shard:int>"), "_tie": first}).unionByName(
        marks, allowMissingColumns=True).withColumn("_own", F.col("_to").isNull())
    # Backwards, so that what lies ahead is a running value.
    ahead = Window.orderBy(F.desc(position), F.desc("_tie")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to = F.coalesce(F.last("_to", ignorenulls=True).over(ahead), F.min("_to").over(Window.partitionBy()))
    return both.withColumn("_next", to).where("_own").select(
        *at.columns, F.col("_next.node").alias("node"), F.col("_next.shard").alias("shard"))


def plan_ring(spark: SparkSession, counts: DataFrame, shards: int, per_shard: int) -> tuple[DataFrame, DataFrame]:
    """Where the keys of every cell go, from (cell, n) ``counts``.

    Returns (cell, arc, before): the arc between two nodes that a cell lies in and how
    many keys of the arc come before it; and (arc, low, high, shard, slot): the arc's
    keys numbered ``low`` up to, not including, ``high`` go to ``shard`` from ``slot`` on.
    Each pass fills a shard or places everything, so there are ``shards`` passes at most.
    """
    nodes = materialize(spark, virtual_nodes(spark, shards, per_shard), "ring_nodes")
    arcs = _next_node(spark, counts, "cell", nodes, inclusive=True).withColumnRenamed("node", "arc")
    earlier = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(spark, arcs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ring_cells")
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    room = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("used"), (
        F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("capacity"))
    moving = cells.groupBy("arc", "shard").agg(F.sum("n").alias("high")).select(
        "arc", F.lit(0).cast("long").alias("low"), "high", F.col("arc").alias("node"), "shard")
    placed = None
    while True:
        before = F.coalesce(F.sum(F.col("high") - F.col("low")).over(
            Window.partitionBy("shard").orderBy("node", "arc", "low").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        split = moving.join(F.broadcast(room), "shard").withColumn("slot", F.col("used") + before).withColumn(
            "cut", F.greatest("low", F.least("high", F.col("low") + F.col("capacity") - F.col("slot"))))
        split = materialize(spark, split, "ring_pass")
        fits = split.where("cut > low").select("arc", "low", F.col("cut").alias("high"), "shard", "slot")
        placed = fits if placed is None else placed.unionByName(fits)
        left = split.where("cut < high").select("arc", F.col("cut").alias("low"), "high", F.col("node").alias("_at"))
        if left.isEmpty():
            return cells.select("cell", "arc", "before"), placed
        taken = fits.groupBy("shard").agg(F.sum(F.col("high") - F.col("low")).alias("more"))
        room = materialize(spark, room.join(taken, "shard", "left").select(
            "shard", (F.col("used") + F.coalesce("more", F.lit(0))).alias("used"), "capacity"), "ring_room")
        open_nodes = nodes.join(room.where("used < capacity"), "shard", "left_semi")
        moving = _next_node(spark, left, "_at", open_nodes, inclusive=False).drop("_at")


def assign(spark: SparkSession, rows: DataFrame, key: str, shards: int = 8, per_shard: int = 64) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and ``slot``, gapless from 0 within each shard.

    ``key`` should be almost unique; rows that share one lie side by side on the ring,
    and a null key is a key like any other. Columns of the same names are replaced.
    Broadcast are only tables whose size the
    number of cells and of virtual nodes bounds.
    """
    counts = rows.groupBy(_cell(F.col(key)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    cells, ranges = plan_ring(spark, counts, shards, per_shard)
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("_cell").orderBy(F.xxhash64(key), *[F.col(c) for c in names])
    numbered = (rows.withColumn("_cell", _cell(F.col(key))).withColumn("_rank", F.row_number().over(order) - 1)
                .join(F.broadcast(cells.toDF("_cell", "_arc", "_before")), "_cell")
                .withColumn("_rank", F.col("_rank") + F.col("_before")))
    to = F.broadcast(ranges.toDF("_in", "_low", "_high", "_shard", "_slot"))
    here = (F.col("_arc") == F.col("_in")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))
    return numbered.join(to, here).select(*names, F.col("_shard").alias("shard"),
                                          (F.col("_slot") + F.col("_rank") - F.col("_low")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most, with each
    text's size (its UTF-8 bytes and an end byte) and checksum. A null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign(spark, docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
