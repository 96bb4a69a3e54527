"""Per-key ordered state machines on streams (``transformWithStateInPandas``).

Spark does not order a group's rows within or across micro-batches, so each key
keeps its rows waiting and drains them in (ts, seq) order once the watermark has
passed them: rows behind the watermark are dropped by Spark, so a waiting row with
``ts < watermark`` can no longer be preceded by a new one. Deadlines are kept by the
machine and fire when the watermark (or the next drained row) is past them; a row
exactly at a deadline is handled first.

State has typed columns. New rows are appended to a list, which leaves those that wait
already alone. A key wakes by event-time timers, which stand on a grid of ``WAKES`` ticks
per watermark delay, so a row is written again at most that many times before it is drained.
A machine's state is removed only when it remembers nothing that a later row could need: a
previous reading or an all-time sum outlives any pause.

Keys that are soon forgotten, such as orders, are many and have few rows each. They share state:
``GROUPS`` groups of keys each keep the rows of a batch as one entry of arrays, with one timer at
a time, so what calls to the state cost depends on the groups and not on the keys or rows.
Users are many too, but some are remembered for good. Their rows wait in such groups, and what is
remembered of a user is read and written only when rows of that user are drained.

The machines follow the same rules as the batch operators, so once the whole
input is read and the watermark has passed every deadline the stream's output
equals the batch result, whatever the batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

WAKES = 8
GROUPS = 1024  # of keys that share state; a started job can't change it
KEYLESS = -1  # the group of the rows whose key is missing
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class Machine:
    """One key's state machine: rows arrive in (ts, seq) order, times in micros.
    ``schema`` has the columns of what ``dump`` gives and ``load`` takes. ``forgets`` says
    that no key remembers anything past its deadlines, ``timeless`` that there are none."""

    schema = ""
    forgets = False
    timeless = False

    def __init__(self, key, state: dict | None):
        self.key = key
        self.load(state or {})

    def load(self, state: dict) -> None: ...

    def dump(self) -> dict:
        return {}

    def on_row(self, row: dict) -> list[tuple]:
        return []

    def advance(self, t: int) -> list[tuple]:
        """Fire everything due strictly before ``t``."""
        return []

    def deadline(self) -> int | None:
        return None

    def remembers(self) -> bool:
        """Whether a later row's outcome can depend on what was seen so far."""
        return any(v is not None for v in self.dump().values())


def _ts(us: int | None):
    return None if us is None else pd.Timestamp(us * 1000, unit="ns", tz="UTC")


class Reconcile(Machine):
    """Two feeds paired one-to-one within ``tolerance`` (see ``joins.reconcile``)."""

    forgets = True
    tolerance = 5_000_000
    left = "app"
    schema = "t bigint, seq bigint, side string"

    def load(self, state):
        self.waiting = state if state.get("t") is not None else None

    def dump(self):
        return self.waiting or {}

    def _unmatched(self, w, status):
        is_left = w["side"] == self.left
        return (self.key, _ts(w["t"]) if is_left else None, w["seq"] if is_left else None,
                None if is_left else _ts(w["t"]), None if is_left else w["seq"], w["side"], status)

    def advance(self, t):
        w = self.waiting
        if w is not None and w["t"] + self.tolerance < t:
            self.waiting = None
            return [self._unmatched(w, "missing_right" if w["side"] == self.left else "missing_left")]
        return []

    def on_row(self, row):
        w, out = self.waiting, []
        if w is not None and w["side"] != row["side"]:
            a, b = (w, row) if w["side"] == self.left else (row, w)
            self.waiting = None
            return [(self.key, _ts(a["t"]), a["seq"], _ts(b["t"]), b["seq"], w["side"], "matched")]
        if w is not None:
            out.append(self._unmatched(w, "superseded"))
        self.waiting = {"t": row["t"], "seq": row["seq"], "side": row["side"]}
        return out

    def deadline(self):
        return None if self.waiting is None else self.waiting["t"] + self.tolerance


class OrderTimeout(Machine):
    """Each ``create`` decided by the key's next event within ``limit``."""

    forgets = True
    limit = 5_000_000
    schema = "t bigint, seq bigint"

    def load(self, state):
        self.pending = state if state.get("t") is not None else None

    def dump(self):
        return self.pending or {}

    def _row(self, p, end, status):
        return (self.key, p["seq"], _ts(p["t"]), _ts(end), _ts(p["t"] + self.limit), status)

    def advance(self, t):
        p = self.pending
        if p is not None and p["t"] + self.limit <= t:
            self.pending = None
            return [self._row(p, None, "timeout")]
        return []

    def on_row(self, row):
        out = []
        p = self.pending
        if p is not None:
            out.append(self._row(p, row["t"], "matched" if row["kind"] == "pay" else "broken"))
        self.pending = {"t": row["t"], "seq": row["seq"]} if row["kind"] == "create" else None
        return out

    def deadline(self):
        # advance fires at t >= start + limit, i.e. strictly after start + limit - 1.
        return None if self.pending is None else self.pending["t"] + self.limit - 1


class RisingAlert(Machine):
    """Alert when a value rises and does not fall for ``horizon``."""

    horizon = 1_000_000
    schema = "prev double, armed bigint"

    def load(self, state):
        self.prev, self.armed = state.get("prev"), state.get("armed")

    def dump(self):
        return {"prev": self.prev, "armed": self.armed}

    def advance(self, t):
        a = self.armed
        if a is not None and a + self.horizon < t:
            self.armed = None
            return [(self.key, _ts(a), _ts(a + self.horizon))]
        return []

    def on_row(self, row):
        v = row["value"]
        if self.prev is not None:
            if v > self.prev and self.armed is None:
                self.armed = row["t"]
            elif v < self.prev:
                self.armed = None
        self.prev = v
        return []

    def deadline(self):
        return None if self.armed is None else self.armed + self.horizon


class FailedLogins(Machine):
    """Three adjacent failed attempts (overlapping matches). What is kept are the last two
    failures, if no other attempt came after them."""

    timeless = True
    schema = "first bigint, first_seq bigint, second bigint, second_seq bigint"

    def load(self, state):
        pairs = ((state.get("first"), state.get("first_seq")), (state.get("second"), state.get("second_seq")))
        self.run = [p for p in pairs if p[0] is not None]

    def dump(self):
        names = (("first", "first_seq"), ("second", "second_seq"))
        return {name: value for own, pair in zip(names, self.run) for name, value in zip(own, pair)}

    def on_row(self, row):
        if row["outcome"] != "fail":
            self.run = []
            return []
        run = [*self.run, (row["t"], row["seq"])]
        self.run = run[-2:]
        return [(self.key, run[0][1], *(_ts(t) for t, _ in run))] if len(run) == 3 else []


class ThrottledMean(Machine):
    """All-time mean reported at most once per ``period``."""

    period = 10_000_000
    schema = "total bigint, n bigint, fire bigint"

    def load(self, state):
        self.total, self.n, self.fire = state.get("total", 0), state.get("n", 0), state.get("fire")

    def dump(self):
        return {"total": self.total, "n": self.n, "fire": self.fire}

    def advance(self, t):
        if self.fire is not None and self.fire < t:
            fire, self.fire = self.fire, None
            return [(self.key, _ts(fire), self.total / self.n)]
        return []

    def on_row(self, row):
        self.total += int(row["value"])
        self.n += 1
        if self.fire is None:
            self.fire = row["t"] + self.period
        return []

    def deadline(self):
        return self.fire


class EarlyWindow(Machine):
    """Running count at every whole second inside one window, then a final count
    at the window's last millisecond (see ``clicks.early_window_count``). The key
    is one (URL, window), so a key's state ends with its window."""

    forgets = True
    size = 10_000_000
    schema = "url string, start bigint, n bigint, next bigint"

    def load(self, state):
        self.url, self.start = state.get("url"), state.get("start")
        self.n, self.next = state.get("n", 0), state.get("next")

    def dump(self):
        return {"url": self.url, "start": self.start, "n": self.n, "next": self.next}

    def _after(self, tick):
        """The tick after ``tick``: the next whole second inside the window, else the
        final firing."""
        nxt = tick + 1_000_000
        return nxt if nxt <= self.start + self.size - 1_000_000 else self.start + self.size - 1000

    def on_row(self, row):
        if self.start is None:
            self.url, self.start = row["url"], int(row["window"])
            self.next = self._after((row["t"] // 1_000_000) * 1_000_000)
        self.n += 1
        return []

    def advance(self, t):
        out = []
        while self.next is not None and self.next < t:
            final = self.next == self.start + self.size - 1000
            out.append((self.url, _ts(self.start), _ts(self.start + self.size), _ts(self.next), self.n, final))
            self.next = None if final else self._after(self.next)
        return out

    def deadline(self):
        return self.next

    def remembers(self):
        return self.next is not None


def _names(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def _columns(pdf: pd.DataFrame, fields: str) -> tuple[list, ...]:
    """The values of each field, with None for all that is missing."""
    columns = (pdf[c] for c in _names(fields))
    return tuple([None if pd.isna(v) else v for v in c.tolist()] if c.hasnans else c.tolist() for c in columns)


def _drain(machine: Machine, rows: list[dict], done: tuple, until: int) -> tuple[list[tuple], tuple]:
    """What ``rows`` and the deadlines before ``until`` give, and the last row done. Rows up to
    ``done`` are copies."""
    out = []
    for place, row in sorted({(r["t"], r["seq"]): r for r in rows}.items()):
        if done[0] is None or place > done:
            out += machine.advance(row["t"])
            out += machine.on_row(row)
            done = place
    return out + machine.advance(until), done


class KeyedProcessor(StatefulProcessor):
    """Runs one machine per key over its rows in order."""

    def __init__(self, machine: type[Machine], fields: str, output: str, tick_ms: int):
        self.machine, self.fields, self.columns, self.tick_ms = machine, fields, _names(output), tick_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.fields)
        # ``done`` is the last drained row: copies of drained rows are skipped.
        self.state = handle.getValueState("machine", f"{self.machine.schema}, done_t bigint, done_seq bigint")

    def _wake(self, us: int) -> None:
        """Set a timer on the first tick at which the watermark is past ``us``."""
        self.handle.registerTimer((us // 1000 // self.tick_ms + 1) * self.tick_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = [row for pdf in rows for row in zip(*_columns(pdf, self.fields))]
        self.waiting.appendList(new)
        for tick in {t // 1000 // self.tick_ms for t, *_ in new}:
            self._wake(tick * self.tick_ms * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        saved = self.state.get() if self.state.exists() else None
        saved = dict(zip([*_names(self.machine.schema), "done_t", "done_seq"], saved)) if saved else {}
        done = (saved.pop("done_t", None), saved.pop("done_seq", None))
        rows = [tuple(row) for row in self.waiting.get()] if self.waiting.exists() else []
        ready, rest = [r for r in rows if r[0] < until], [r for r in rows if r[0] >= until]
        machine = self.machine(key[0], saved)
        out, done = _drain(machine, [dict(zip(_names(self.fields), r)) for r in ready], done, until)
        if ready:
            if rest:
                self.waiting.put(rest)
            else:
                self.waiting.clear()
        if machine.deadline() is not None:
            self._wake(machine.deadline())
        if rest or machine.remembers():
            kept = machine.dump()
            self.state.update((*(kept.get(c) for c in _names(machine.schema)), *done))
        elif self.state.exists():
            self.state.clear()
        if out:
            # object columns keep 64-bit ids exact even when some are null
            yield pd.DataFrame(out, columns=self.columns, dtype=object)


class GroupProcessor(KeyedProcessor):
    """Runs the machines of a group of keys, which are the column ``own_key`` of its rows. Only
    keys that wait for a deadline or for the watermark have state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        arrays = (part.split(maxsplit=1) for part in self.fields.split(","))
        self.waiting = handle.getListState("waiting", ", ".join(f"{name} array<{kind}>" for name, kind in arrays))
        self.key = next(part for part in self.fields.split(",") if part.split()[0] == "own_key")
        self.machines = f"{self.machine.schema}, done_t bigint, done_seq bigint"
        self._open(handle)

    def _open(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getListState("machines", f"{self.key}, {self.machines}")

    def _saved(self, ready: dict) -> dict:
        """The state of the keys that have rows ``ready`` or may have a deadline."""
        return {own: state for own, *state in self.state.get()}

    def _save(self, kept: dict, saved: dict) -> None:
        """Replace what ``_saved`` gave by ``kept``."""
        if kept:
            self.state.put([(own, *state) for own, state in kept.items()])
        elif saved:
            self.state.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = []
        for pdf in rows:
            new = _columns(pdf, self.fields)
            self.waiting.appendValue(new)
            first.append(min(new[0]))
        # What comes later than the first is woken for when that one is drained.
        self._wake(min(first) // 1000 // self.tick_ms * self.tick_ms * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        names, fields = _names(self.machines), _names(self.fields)
        rows, ready = [r for batch in self.waiting.get() for r in zip(*batch)], {}
        rest = [r for r in rows if r[0] >= until]
        own = fields.index("own_key")
        for r in rows:
            if r[0] < until:
                ready.setdefault(r[own], []).append(r)
        waits = {r[own] for r in rest}
        saved = self._saved(ready)
        out, kept, due = [], {}, [r[0] // 1000 // self.tick_ms * self.tick_ms * 1000 for r in rest]
        for k in saved | ready:
            state = dict(zip(names, saved.get(k, ())))
            machine = self.machine(None if key[0] == KEYLESS else k, state)
            new, done = _drain(machine, [dict(zip(fields, r)) for r in ready.get(k, [])], (state.get("done_t"), state.get("done_seq")), until)
            out += new
            if machine.deadline() is not None:
                due.append(machine.deadline())
            if k in waits or machine.remembers():
                left = machine.dump()
                kept[k] = (*(left.get(c) for c in _names(self.machine.schema)), *done)
        if rest and len(rest) < len(rows):
            self.waiting.put([tuple(map(list, zip(*rest)))])
        elif rows and not rest:
            self.waiting.clear()
        self._save(kept, saved)
        if due:
            self._wake(min(due))
        if out:
            yield pd.DataFrame(out, columns=self.columns, dtype=object)


class TimelessGroupProcessor(GroupProcessor):
    """A group whose keys have no deadlines and may be remembered for good. Keys without rows to
    drain are left alone, however many there are."""

    def _open(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getMapState("machines", self.key, self.machines)

    def _saved(self, ready: dict) -> dict:
        found = ((own, self.state.getValue((own,))) for own in ready)
        return {own: state for own, state in found if state is not None}

    def _save(self, kept: dict, saved: dict) -> None:
        for own, state in kept.items():
            self.state.updateValue((own,), state)
        for own in saved.keys() - kept.keys():
            self.state.removeKey((own,))


@dataclass(frozen=True)
class KeyedJob:
    machine: type[Machine]
    output_schema: str
    key: str
    fields: dict[str, str]  # machine field -> input column
    where: str | None = None  # rows the rule ignores are dropped first

    def output_schema_names(self):
        return _names(self.output_schema)

    def apply(self, stream: DataFrame, delay: str) -> DataFrame:
        """Run the machine per key over ``stream`` (which has ``ts`` and ``seq``),
        with a watermark of ``delay`` on ``ts``. The state lies in RocksDB, which this sets for
        the session's streaming queries started from now on."""
        spark = stream.sparkSession
        spark.conf.set(_PROVIDER, ROCKSDB)
        rows = (stream.where(self.where) if self.where else stream).where("ts IS NOT NULL").withWatermark("ts", delay).select(
            F.col(self.key).alias("own_key"), "ts", F.unix_micros("ts").alias("t"), "seq", *[F.col(c).alias(f) for f, c in self.fields.items()])
        processor = GroupProcessor if self.machine.forgets else TimelessGroupProcessor if self.machine.timeless else KeyedProcessor
        shared = ["own_key"] if issubclass(processor, GroupProcessor) else []
        fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("t", "seq", *shared, *self.fields))
        tick_ms = max(1, int(spark.sql(f"SELECT unix_millis(timestamp_millis(0) + INTERVAL {delay})").first()[0]) // WAKES)
        if shared:
            # A missing key would turn all whole numbers beside it into floats on the way to Python.
            none = F.col("own_key").isNull()
            rows = rows.withColumns({
                "_group": F.when(none, KEYLESS).otherwise(F.pmod(F.xxhash64("own_key"), F.lit(GROUPS))),
                "own_key": F.when(none, F.lit(0).cast(rows.schema["own_key"].dataType)).otherwise(F.col("own_key"))})
        return rows.groupBy("_group" if shared else "own_key").transformWithStateInPandas(
            processor(self.machine, fields, self.output_schema, tick_ms), self.output_schema, "append", "EventTime")


RECONCILE = KeyedJob(Reconcile, "order_id string, left_ts timestamp, left_seq bigint, right_ts timestamp, "
                     "right_seq bigint, first_side string, status string", "order_id", {"side": "feed"},
                     "feed IN ('app', 'wallet')")
ORDER_TIMEOUT = KeyedJob(OrderTimeout, "order_id string, start_seq bigint, start_ts timestamp, end_ts timestamp, "
                         "deadline timestamp, status string", "order_id", {"kind": "event_type"})
RISING_ALERT = KeyedJob(RisingAlert, "sensor_id string, rise_ts timestamp, alert_ts timestamp", "sensor_id",
                        {"value": "temperature"}, "temperature IS NOT NULL")
FAILED_LOGINS = KeyedJob(FailedLogins, "user_id bigint, first_seq bigint, first_ts timestamp, second_ts timestamp, "
                         "third_ts timestamp", "user_id", {"outcome": "outcome"})
THROTTLED_MEAN = KeyedJob(ThrottledMean, "source string, fire_ts timestamp, mean double", "source", {"value": "v"},
                          "v IS NOT NULL")
EARLY_WINDOW = KeyedJob(EarlyWindow, "url string, window_start timestamp, window_end timestamp, fire_ts timestamp, "
                       "n bigint, is_final boolean", "window_key", {"url": "url", "window": "window_us"})
