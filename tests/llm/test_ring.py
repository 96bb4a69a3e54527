"""The bounded-load ring against a walk of every key on its own."""

from bisect import bisect_right

from pyspark.sql import functions as F

from tidemark.llm import sharding


def test_equals_a_walk_key_by_key(spark):
    shards, per_shard = 5, 3
    rows = spark.range(700).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("key"), "id")
    nodes = dict(map(tuple, sharding.virtual_nodes(spark, shards, per_shard).collect()))
    ring = sorted(nodes)
    ahead = lambda at: ring[bisect_right(ring, at) % len(ring)]
    keys = sorted(map(tuple, rows.select(sharding._cell(F.col("key")).alias("cell"), F.xxhash64("key"), "key", "id").collect()))
    at = [ahead(cell - 1) for cell, *_ in keys]
    arc, room, place = at.copy(), {s: len(keys) // shards + (s < len(keys) % shards) for s in range(shards)}, {}
    used = dict.fromkeys(room, 0)
    while len(place) < len(keys):
        for k in sorted((k for k in range(len(keys)) if k not in place), key=lambda k: (at[k], arc[k], k)):
            shard = nodes[at[k]]
            if used[shard] < room[shard]:
                place[k] = (shard, used[shard])
                used[shard] += 1
        for k in range(len(keys)):
            while k not in place and used[nodes[at[k]]] == room[nodes[at[k]]]:
                at[k] = ahead(at[k])
    got = {r["id"]: (r["shard"], r["slot"]) for r in sharding.assign(spark, rows, "key", shards, per_shard).collect()}
    assert got == {keys[k][3]: p for k, p in place.items()}
