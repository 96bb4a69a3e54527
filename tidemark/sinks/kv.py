"""Writing each key's latest value to a key-value store.

Every write carries the version (the click's ``seq``) and the client stores a
value only if its version is newer than the stored one, so a retried or replayed
batch can never let an older click overwrite a newer one. Writes go out from the
executors in groups of bounded size, one client per partition; a group that fails is
sent again by a new client.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP, ATTEMPTS = 1_000, 4


class KeyValueClient(Protocol):
    def set_if_newer(self, writes: list[tuple[str, str, int]]) -> None:
        """Store each (key, value, version) whose version is newer than the stored one."""

    def close(self) -> None: ...


def newest_per_key(df: DataFrame, key: str = "user_name", value: str = "url", version: str = "seq") -> DataFrame:
    """The newest non-null value per key: what the store must end up holding."""
    best = F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x")))
    return (df.where(F.col(value).isNotNull()).groupBy(key).agg(best.alias("_b"))
            .select(key, F.col("_b.x").alias(value), F.col("_b.v").alias(version)))


def send(writes: Iterable[tuple[str, str, int]], connect: Callable[[], KeyValueClient], group: int = GROUP,
         attempts: int = ATTEMPTS, wait: float = 1.0) -> None:
    """Send ``writes`` in groups. A failed group is tried again, after ``wait`` seconds and
    then twice as long each time; the last failure is raised, so that Spark repeats the task."""
    client = None
    try:
        for own in batched(writes, group):
            for attempt in range(1, attempts + 1):
                try:
                    client = client or connect()
                    client.set_if_newer(list(own))
                    break
                except Exception:
                    if attempt == attempts:
                        raise
                    broken, client = client, None
                    if broken:
                        broken.close()
                    time.sleep(wait * 2 ** (attempt - 1))
    finally:
        if client:
            client.close()


def write_latest(df: DataFrame, connect: Callable[[], KeyValueClient], key: str = "user_name", value: str = "url",
                 version: str = "seq", group: int = GROUP, wait: float = 1.0) -> None:
    """Write the newest value per key through clients made on the executors."""
    newest_per_key(df, key, value, version).select(key, value, version).foreachPartition(
        lambda rows: send(map(tuple, rows), connect, group, wait=wait))


def store_rows(table: DataFrame) -> DataFrame:
    """A (user_name, url, seq) table seen as the store's content: (user_name, url)."""
    return table.select("user_name", "url")


def version_text(version: int) -> str:
    """A 64-bit version as text of fixed length whose alphabetical order is the versions'
    own. Scripts in the store compare numbers as floating point, which is inexact above 2^53."""
    return f"{version + (1 << 63):020d}"


class RedisClient:
    """Compare-and-set on a Redis hash per key holding ``seq`` and ``value``. Without a
    ``connection`` it connects to ``host`` (needs the ``redis`` package)."""

    SCRIPT = """
local stored = redis.call('HGET', KEYS[1], 'seq')
if (not stored) or stored < ARGV[2] then
  redis.call('HSET', KEYS[1], 'seq', ARGV[2], 'value', ARGV[1])
end
"""

    def __init__(self, host: str = "localhost", port: int = 6379, prefix: str = "latest_url:", connection=None):
        if connection is None:
            import redis

            connection = redis.Redis(host=host, port=port)
        self._redis, self._prefix = connection, prefix
        self._set = connection.register_script(self.SCRIPT)

    def set_if_newer(self, writes: list[tuple[str, str, int]]) -> None:
        pipe = self._redis.pipeline(transaction=False)
        for key, value, version in writes:
            self._set(keys=[self._prefix + key], args=[value, version_text(version)], client=pipe)
        pipe.execute()

    def close(self) -> None:
        self._redis.close()
