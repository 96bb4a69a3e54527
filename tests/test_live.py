"""Live jobs: the result after a full run equals the batch definition, and
restarts or replays neither lose nor repeat rows."""

import os
import random
import tempfile

import pytest

from tests.compare import assert_same, duck, rows_of_spark
from tidemark.plans import clicks, live, logins, numbers, orders, sensors, text
from tidemark.sinks.snapshot import VersionedTable
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs, keyed, ordered
from tidemark.streaming.runner import StreamPaths, keep_running

CASES = ["word_count_stream", "topic_consume", "resumable_behavior_load", "latest_url_table_upsert",
         "latest_url_kv_upsert", "hot_items_stream", "control_filter_stream", "order_payment_join_stream",
         "shipment_interval_join_stream", "union_watermarked_stream", "login_failure_runs_stream",
         "running_totals_stream", "event_time_followup_stream", "order_delivery_monitor",
         "parcel_payment_audit"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(live, name)(spark, root), duck(root), getattr(live, f"{name.upper()}_SQL"))


def _split_lines(spark, root, folder, parts):
    lines = spark.read.parquet(f"{root}/text_lines.parquet")
    lo, hi = lines.agg({"line_id": "min"}).first()[0], lines.agg({"line_id": "max"}).first()[0]
    width = (hi - lo) // parts + 1
    return [lines.where((lines.line_id >= lo + i * width) & (lines.line_id < lo + (i + 1) * width))
            for i in range(parts)]


def test_word_count_stream_restart(spark, data_root):
    root = f"{data_root}/sf0.01"
    source = tempfile.mkdtemp(prefix="lines-", dir=os.environ.get("TMPDIR", "/tmp"))
    paths = StreamPaths(tempfile.mkdtemp(prefix="wc-"))
    table = VersionedTable(spark, paths.output("counts"), spark.createDataFrame([], "word string, count bigint").schema)
    first, second = _split_lines(spark, root, source, 2)
    first.write.mode("append").parquet(source)
    jobs.word_count(stream_table(spark, source), table, paths.checkpoint)
    second.write.mode("append").parquet(source)
    # A second run from the same checkpoint reads only the new file.
    jobs.word_count(stream_table(spark, source), table, paths.checkpoint)
    whole = spark.read.parquet(f"{root}/text_lines.parquet")
    assert rows_of_spark(table.read()) == rows_of_spark(text.word_count(whole))


def test_versioned_table_replay_is_idempotent(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t",
                           spark.createDataFrame([], "user_name string, url string, seq bigint").schema)
    first = spark.createDataFrame([("u", "/a", 1), ("v", "/b", 2)], "user_name string, _url string, _seq bigint")
    assert table.update(1, lambda cur: jobs.merge_latest(cur, first))
    newer = spark.createDataFrame([("u", "/c", 3)], "user_name string, _url string, _seq bigint")
    assert table.update(2, lambda cur: jobs.merge_latest(cur, newer))
    # The same batch delivered again, and an older click, change nothing.
    assert not table.update(2, lambda cur: jobs.merge_latest(cur, newer))
    older = spark.createDataFrame([("u", "/old", 0)], "user_name string, _url string, _seq bigint")
    assert table.update(3, lambda cur: jobs.merge_latest(cur, older))
    got = {r["user_name"]: (r["url"], r["seq"]) for r in table.read().collect()}
    assert got == {"u": ("/c", 3), "v": ("/b", 2)}


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_batch_of_one_key_rewrites_one_part(spark):
    path = tempfile.mkdtemp(prefix="vt-")
    table = VersionedTable(spark, path, "user_name string, url string, seq bigint", ["user_name"], parts=8)
    everyone = spark.createDataFrame([(f"u{i}", f"/{i}", i) for i in range(100)], table.schema)
    table.commit(everyone, 0)
    first = _files(f"{path}/data")
    assert len(first) == 8
    for version in range(1, 8):
        change = spark.createDataFrame([("u7", f"/new{version}", 1000 + version)], "user_name string, _url string, _seq bigint")
        assert table.update(version, lambda current: jobs.merge_latest(current, change), change)
        if version == 1:
            assert first < _files(f"{path}/data") and len(_files(f"{path}/data")) == 9
    # Seven parts are as first written; of the eighth, the last three versions stay.
    left = _files(f"{path}/data")
    assert len(left) == 10 and len(left & first) == 7
    got = {r.user_name: r.url for r in table.read().collect()}
    assert got == {f"u{i}": f"/{i}" for i in range(100)} | {"u7": "/new7"}
    # Another run goes on from the same files and deletes none that it didn't write.
    again = VersionedTable(spark, path, table.schema, ["user_name"], parts=8)
    assert again.update(8, lambda current: current.where("false"), everyone) and again.read().isEmpty()
    assert left <= _files(f"{path}/data") and table.read(7).count() == 100


def _plain_totals(rows):
    totals, out = {}, []
    for seq, source, v in sorted(rows):
        own = totals.setdefault(source, [])
        if v is not None:
            own.append(v)
        out.append((seq, source, *((sum(own), int(sum(own) / len(own)), max(own), min(own)) if own else (None,) * 4)))
    return out


def test_running_totals_over_late_and_repeated_rows(spark):
    """Rows made up here come in three batches: some twice, one long after higher ones."""
    batches = [[(1, "a", 5), (2, "a", None), (4, "a", -8), (5, "b", None)], [(4, "a", -8), (6, "a", 20), (7, "c", 1)],
               [(3, "a", 100), (3, "a", 100), (6, "a", 20), (8, "b", 2)]]
    source, paths = tempfile.mkdtemp(prefix="totals-"), StreamPaths(tempfile.mkdtemp(prefix="totals-"))
    schema = "seq long, source string, v int"
    spark.createDataFrame([], schema).write.mode("append").parquet(source)
    job = ordered.running_totals(spark, stream_table(spark, source), paths, start=lambda w: keep_running(w, every="1 second"))
    assert job.results().collect() == []
    seen = set()
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        seen |= set(batch)
        job.query.processAllAvailable()
        assert sorted(map(tuple, job.results().collect())) == _plain_totals(seen)
        if i == 1:  # the last batch comes after a stop
            job.stop()
            job = ordered.running_totals(spark, stream_table(spark, source), paths, start=lambda w: keep_running(w, every="1 second"))
    assert job.query.isActive
    job.stop()


def test_resumable_load_restart(spark, data_root):
    root = f"{data_root}/sf0.01"
    messages = spark.read.parquet(f"{root}/feed_messages.parquet")
    source = tempfile.mkdtemp(prefix="msgs-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="load-"))
    a, b = messages.randomSplit([0.5, 0.5], seed=7)
    a.write.mode("append").parquet(source)
    jobs.load_behavior(stream_table(spark, source), paths)
    b.write.mode("append").parquet(source)
    rows, quarantine = jobs.load_behavior(stream_table(spark, source), paths)
    con = duck(root)
    assert_same(rows, con, live.RESUMABLE_BEHAVIOR_LOAD_SQL)
    total = con.execute("SELECT count(*) FROM feed_messages WHERE topic = 'user-behavior'").fetchone()[0]
    assert rows.count() + quarantine.count() == total


def test_order_payment_join_restart(spark, data_root):
    """Both feeds arrive in two parts with a restart between them; copies of a row
    may land in either part. Pairs across the parts are found, none twice."""
    root = f"{data_root}/odd"
    events, pays = tempfile.mkdtemp(prefix="ev-"), tempfile.mkdtemp(prefix="pay-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="join-"))
    ev_parts = spark.read.parquet(f"{root}/order_events.parquet").randomSplit([0.5, 0.5], seed=3)
    pay_parts = spark.read.parquet(f"{root}/payment_feed.parquet").randomSplit([0.5, 0.5], seed=4)
    for ev_part, pay_part in zip(ev_parts, pay_parts):
        ev_part.write.mode("append").parquet(events)
        pay_part.write.mode("append").parquet(pays)
        jobs.order_payment_join(stream_table(spark, events), stream_table(spark, pays),
                                paths.output(), paths.checkpoint)
    assert_same(spark.read.parquet(paths.output()), duck(root), live.ORDER_PAYMENT_JOIN_STREAM_SQL)


def test_shipment_interval_join_in_arrival_order(spark, data_root):
    """Order events arrive in four parts in arrival (seq) order with a restart
    after each; the watermark advances between parts and expires state, and the
    pairs equal the batch join because no event is an hour behind the stream."""
    root = f"{data_root}/odd"
    source = tempfile.mkdtemp(prefix="orders-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="ship-"))
    events = spark.read.parquet(f"{root}/order_events.parquet")
    lo, hi = events.agg({"seq": "min"}).first()[0], events.agg({"seq": "max"}).first()[0]
    width = (hi - lo) // 4 + 1
    for i in range(4):
        events.where((events.seq >= lo + i * width) & (events.seq < lo + (i + 1) * width)).write.mode(
            "append").parquet(source)
        jobs.shipment_interval_join(stream_table(spark, source), stream_table(spark, source),
                                    paths.output(), paths.checkpoint)
    assert_same(spark.read.parquet(paths.output()), duck(root), live.SHIPMENT_INTERVAL_JOIN_STREAM_SQL)


def test_merged_watermark_across_batches(spark, data_root):
    """The payment feed arrives in three parts in seq order, each part also holding
    copies of rows from the part before; the merged watermark each row sees is
    the same as over the whole feed at once."""
    root = f"{data_root}/odd"
    source = tempfile.mkdtemp(prefix="pay-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="wm-"))
    feed = spark.read.parquet(f"{root}/payment_feed.parquet")
    lo, hi = feed.agg({"seq": "min"}).first()[0], feed.agg({"seq": "max"}).first()[0]
    width = (hi - lo) // 3 + 1
    previous = None
    for i in range(3):
        part = feed.where((feed.seq >= lo + i * width) & (feed.seq < lo + (i + 1) * width))
        # Redelivery: the tail of the previous part arrives again with this one.
        batch = part if previous is None else part.unionByName(previous.orderBy("seq", ascending=False).limit(5))
        batch.write.mode("append").parquet(source)
        got = ordered.merged_watermark(spark, stream_table(spark, source), paths)
        previous = part
    assert_same(got, duck(root), live.UNION_WATERMARKED_STREAM_SQL)


def test_control_filter_state_has_the_size_of_the_delay(spark):
    """A steady feed made up here: ten clicks a minute, a control every five; each comes up to a
    minute late. The state stops growing, and the result is that of all rows at once."""
    minute = lambda m: f"2025-01-01 {m // 60:02d}:{m % 60:02d}"
    url = lambda m: f"/{m // 5 % 3}"
    source = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("clicks", "controls")}
    paths, sizes, want = StreamPaths(tempfile.mkdtemp(prefix="control-")), [], set()
    for step in range(6):
        own = range(20 * step, 20 * step + 20)
        clicks = [(10 * m + i, "u", f"/{i % 3}", f"{minute(m)}:{6 * i:02d}") for m in own for i in range(10)]
        want |= {c[0] for m in own for c in clicks if c[0] // 10 == m and c[2] == url(m)}
        rows = {"clicks": (clicks, "seq long, user_name string, url string, t string"),
                "controls": ([(m, url(m), f"{minute(m)}:00") for m in own if m % 5 == 0], "seq long, value string, t string")}
        for name in source:
            spark.createDataFrame(*rows[name]).selectExpr("* EXCEPT (t)", "timestamp(t) AS ts").coalesce(1).write.mode("append").parquet(source[name])
        job = ordered.control_filter(spark, *[stream_table(spark, source[n]) for n in ("clicks", "controls")], paths, delay_ms=60_000)
        state = [VersionedTable(spark, paths.output(n), s).read().count() for n, s in (
            ("waiting", "seq bigint, user_name string, url string, ts timestamp"), ("controls", "seq bigint, value string, ts timestamp"))]
        sizes.append(state)
        assert {r.seq for r in job.results().collect()} == want
    assert all(clicks <= 11 and controls <= 5 for clicks, controls in sizes[1:]) and sizes[1] == sizes[-1]


BATCH = {
    "url_views_stream": clicks.url_views_arrival_window,
    "reconciliation_stream": orders.payment_reconciliation,
    "order_timeout_stream": orders.order_timeout_detection,
    "rising_alert_stream": sensors.sensor_rising_alert,
    "login_failure_stream": logins.login_failure_detection,
    "throttled_mean_stream": numbers.throttled_mean_report,
    "early_window_stream": clicks.early_window_count,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_closed_stream_equals_batch(spark, data_root, name):
    root = f"{data_root}/odd"
    want = BATCH[name](spark, root)
    assert rows_of_spark(getattr(live, name)(spark, root).select(*want.columns)) == rows_of_spark(want)


def test_unique_visitors_stream_counts_exactly(spark, data_root):
    """All rows come in one batch, so none is late, and each user counts once an hour."""
    root = f"{data_root}/odd"
    want = duck(root).execute("""SELECT ts_sec // 3600 AS h, count(DISTINCT user_id) AS uv FROM user_behavior
                                 WHERE behavior = 'pv' AND ts_sec IS NOT NULL GROUP BY h""").fetchall()
    got = live.unique_visitors_stream(spark, root).selectExpr("unix_seconds(window_start) div 3600", "uv").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def _in_parts(spark, rows, parts, again=5):
    """``rows`` in ``parts`` files in seq order; each file also brings some of the last one's rows again."""
    lo, hi = rows.selectExpr("min(seq)", "max(seq)").first()
    width, before = (hi - lo) // parts + 1, None
    for i in range(parts):
        part = rows.where((rows.seq >= lo + i * width) & (rows.seq < lo + (i + 1) * width))
        yield part if before is None else part.unionByName(before.orderBy("seq", ascending=False).limit(again))
        before = part


@pytest.mark.parametrize("lateness", [None, 5000])
def test_lateness_across_batches(spark, data_root, lateness):
    """Clicks that arrive in parts, some twice, are judged as in one batch: by the clicks before them."""
    rows = spark.read.parquet(f"{data_root}/odd/url_visits.parquet")
    source, paths = tempfile.mkdtemp(prefix="late-"), StreamPaths(tempfile.mkdtemp(prefix="router-"))
    for part in _in_parts(spark, rows, 3):
        part.write.mode("append").parquet(source)
        counts, diverted = ordered.lateness_router(spark, stream_table(spark, source), paths, 0 if lateness is None else 5000, lateness)
    high, late, kept = None, set(), {}
    delay = 0 if lateness is None else 5_000_000
    for seq, url, us in sorted({tuple(r) for r in rows.where("url IS NOT NULL").selectExpr("seq", "url", "unix_micros(ts)").collect()}):
        start = us // 5_000_000 * 5_000_000
        wm = None if high is None else high - delay - 1000
        behind = wm is not None and (us < wm if lateness is None else start + 5_000_000 - 1000 + lateness * 1000 <= wm)
        if behind:
            late.add(seq)
        else:
            kept[url, start] = kept.get((url, start), 0) + 1
        high = us if high is None else max(high, us)
    assert late and {r.seq for r in diverted.collect()} == late and diverted.count() == len(late)
    got = {}
    for r in counts.selectExpr("url", "unix_micros(window_start) AS w", "n").collect():
        got.setdefault((r.url, r.w), []).append(r.n)
    assert {k: max(v) for k, v in got.items()} == kept and (lateness is not None or all(len(v) == 1 for v in got.values()))


def test_a_key_remembers_across_a_pause(spark):
    """The next reading, login or number of a key may come long after the watermark passed the last."""
    rows = [[(1, "k", 10.0, "fail", "2025-01-01 00:00:00"), (2, "k", 12.0, "fail", "2025-01-01 00:00:01"),
             (3, "other", 1.0, "ok", "2025-01-02 00:00:00")],
            [(4, "k", 20.0, "fail", "2025-01-03 00:00:00"), (5, "other", 1.0, "ok", "2025-01-05 00:00:00")],
            [(6, "other", 1.0, "ok", "2025-01-06 00:00:00")]]
    cases = [
        (keyed.KeyedJob(keyed.FailedLogins, keyed.FAILED_LOGINS.output_schema.replace("user_id bigint", "k string"), "k",
                        {"outcome": "outcome"}), lambda got: [r.first_seq for r in got] == [1]),
        (keyed.KeyedJob(keyed.RisingAlert, keyed.RISING_ALERT.output_schema, "k", {"value": "v"}),
         lambda got: sorted(r.rise_ts.day for r in got if r.sensor_id == "k") == [1, 3]),
        (keyed.KeyedJob(keyed.ThrottledMean, keyed.THROTTLED_MEAN.output_schema, "k", {"value": "v"}),
         lambda got: sorted(r.mean for r in got if r.source == "k") == [11.0, 14.0]),
    ]
    for job, right in cases:
        source, paths = tempfile.mkdtemp(prefix="pause-"), StreamPaths(tempfile.mkdtemp(prefix="pause-"))
        for part in rows:
            spark.createDataFrame(part, "seq long, k string, v double, outcome string, t string").selectExpr(
                "seq", "k", "v", "outcome", "timestamp(t) AS ts").coalesce(1).write.mode("append").parquet(source)
            jobs.keyed_stream(stream_table(spark, source), job, paths.output(), paths.checkpoint, "1 second")
        assert right(spark.read.parquet(paths.output()).collect()), job.machine


def test_odd_login_attempts(spark):
    """Attempts made up here, each logged twice: without a user, of users with large ids, with odd outcomes."""
    draw, roots = random.Random(3), [tempfile.mkdtemp(prefix="logins-") for _ in range(2)]
    users, outcomes = [None, *range(5), *range(1 << 60, (1 << 60) + 5)], ["fail"] * 6 + [None, "FAIL", "", "success"]
    rows = spark.createDataFrame([(i, draw.choice(users), draw.choice(outcomes), 600 * draw.randrange(300)) for i in range(600)],
                                 "seq long, user_id long, outcome string, s long").selectExpr(
        "seq", "user_id", "outcome", "timestamp_seconds(1735689600 + s) AS ts")
    for root, own in zip(roots, (rows, rows.unionByName(rows))):
        own.coalesce(1).write.parquet(f"{root}/login_events.parquet")
    want = rows_of_spark(logins.login_failure_detection(spark, roots[0]))
    assert len(want) > 20 and rows_of_spark(live.login_failure_stream(spark, roots[1])) == want
    want = rows_of_spark(logins.login_failure_runs(spark, roots[0]))
    assert rows_of_spark(live.login_failure_runs_stream(spark, roots[1])) == want


def test_hot_items_are_published_once(spark, data_root):
    """A run that ends between messages leaves open windows; later runs publish each window once."""
    log = spark.read.parquet(f"{data_root}/odd/feed_messages.parquet").where("topic = 'user-behavior'")
    cut = log.selectExpr("percentile_approx(ktimestamp, 0.5)").first()[0]
    source, paths = tempfile.mkdtemp(prefix="hot-"), StreamPaths(tempfile.mkdtemp(prefix="hot-"))
    for part in (log.where(log.ktimestamp <= cut), log.where(log.ktimestamp > cut)):
        part.write.mode("append").parquet(source)
        ordered.hot_items_topic(spark, stream_table(spark, source), paths)
        final = spark.read.parquet(paths.output("windows"))
        assert final.count() == final.select("window_start", "rank").distinct().count()
    assert_same(ordered.hot_items_topic(spark, stream_table(spark, source), paths), duck(f"{data_root}/odd"), live.HOT_ITEMS_STREAM_SQL)


def test_hot_items_parse_their_messages_once(spark, monkeypatch):
    """The steps that read the views several times get them parsed. The messages are made up here."""
    given, scan = [], ordered.prefix_aggregate
    monkeypatch.setattr(ordered, "prefix_aggregate", lambda df, *args, **kwargs: given.append(df) or scan(df, *args, **kwargs))
    source, paths = tempfile.mkdtemp(prefix="hot-"), StreamPaths(tempfile.mkdtemp(prefix="hot-"))
    values = ["1,10,5,pv,1735689600", "2,10,5,pv,1735689660", "2,11,5,buy,1735689661", "3,10,5,pv,soon", None]
    spark.createDataFrame([("user-behavior", 0, i, i, v) for i, v in enumerate(values)],
                          "topic string, kpartition int, koffset long, s long, value string").selectExpr(
        "topic", "kpartition", "koffset", "timestamp_seconds(s) AS ktimestamp", "value").write.mode("append").parquet(source)
    got = ordered.hot_items_topic(spark, stream_table(spark, source), paths).collect()
    assert len(got) == 12 and {(r["rank"], r["item_id"], r["views"]) for r in got} == {(1, "10", 2)}
    assert spark.read.parquet(paths.output("quarantine")).count() == 2
    assert given and not any("value" in df._jdf.queryExecution().optimizedPlan().toString() for df in given)
