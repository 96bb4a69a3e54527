"""The key-value writer against stores that live in this process or in a folder. The clicks
are made up here."""

import os
import random
import tempfile

import pytest

from tests.compare import duck
from tidemark.plans import live
from tidemark.sinks import kv
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs


class Store:
    """Fails on the calls whose numbers ``fails`` has, after storing half of the group."""

    def __init__(self, fails=()):
        self.rows, self.groups, self.fails, self.open, self.clients = {}, [], set(fails), 0, 0

    def connect(self):
        self.open, self.clients = self.open + 1, self.clients + 1
        return self

    def set_if_newer(self, writes):
        self.groups.append(len(writes))
        failed = len(self.groups) in self.fails
        for key, value, version in writes[:len(writes) // 2 if failed else None]:
            if key not in self.rows or self.rows[key][1] < version:
                self.rows[key] = (value, version)
        if failed:
            raise ConnectionError

    def close(self):
        self.open -= 1


def test_groups_are_bounded_and_sent_again():
    store = Store(fails=[2, 3, 5])
    writes = [(f"u{i}", f"/{i}", i) for i in range(95)]
    kv.send(iter(writes), store.connect, group=20, wait=0)
    assert store.rows == {k: (v, n) for k, v, n in writes} and store.groups == [20] * 7 + [15]
    assert store.open == 0 and store.clients == 4
    kv.send([("u5", "/old", 1), ("u6", "/new", 100)], store.connect)
    assert store.rows["u5"] == ("/5", 5) and store.rows["u6"] == ("/new", 100)


def test_the_last_failure_is_raised():
    store = Store(fails=range(1, 9))
    with pytest.raises(ConnectionError):
        kv.send([("u", "/", 1)], store.connect, attempts=3, wait=0)
    assert len(store.groups) == 3 and store.open == 0


def test_versions_compare_exactly_as_text():
    near = [v + d for v in (-(1 << 63) + 1, -1, 0, 1 << 53, (1 << 63) - 2) for d in (-1, 0, 1)]
    random.Random(1).shuffle(near)
    assert sorted(near, key=kv.version_text) == sorted(near)


def test_redis_client_sends_one_pipeline_a_group():
    calls = []

    class Connection:
        def register_script(self, script):
            return lambda keys, args, client: client.append((keys, args))

        def pipeline(self, transaction):
            class Pipe(list):
                execute = lambda pipe: calls.append(list(pipe))
            return Pipe()

        def close(self):
            calls.append("closed")

    kv.send([("a", "/1", 7), ("b", "/2", 8), ("c", "/3", 9)], lambda: kv.RedisClient(connection=Connection()), group=2)
    text = kv.version_text
    assert calls == [[(["latest_url:a"], ["/1", text(7)]), (["latest_url:b"], ["/2", text(8)])], [(["latest_url:c"], ["/3", text(9)])], "closed"]


class FolderStore:
    """One file per key, so that writers in other processes share it."""

    def __init__(self, folder):
        self.folder = folder

    def set_if_newer(self, writes):
        for key, value, version in writes:
            path = os.path.join(self.folder, key.encode().hex())
            if not os.path.exists(path) or int(open(path).readline()) < version:
                with open(path, "w") as f:
                    f.write(f"{version}\n{value}")

    def close(self):
        pass


def test_live_clicks_reach_an_external_store(spark, data_root):
    root = f"{data_root}/odd"
    store, source, checkpoint = (tempfile.mkdtemp(prefix="kv-") for _ in range(3))
    parts = spark.read.parquet(f"{root}/url_visits.parquet").randomSplit([0.5, 0.5], seed=2)
    for part in parts:
        part.write.mode("append").parquet(source)
        jobs.latest_url_to_store(stream_table(spark, source), lambda: FolderStore(store), checkpoint)
    got = {(bytes.fromhex(name).decode(), open(os.path.join(store, name), newline="").read().split("\n", 1)[1]) for name in os.listdir(store)}
    assert got == set(duck(root).execute(live.LATEST_URL_KV_UPSERT_SQL).fetchall())
