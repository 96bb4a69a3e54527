"""What a key's state costs: new rows leave those that wait alone. The rows are made up here."""

import pandas as pd

from tidemark.streaming import keyed


class Held:
    """Stands in for Spark's list and value state."""

    def __init__(self):
        self.value, self.appended, self.written = None, 0, 0

    def exists(self):
        return self.value is not None

    def get(self):
        return iter(self.value) if isinstance(self.value, list) else self.value

    def appendList(self, rows):
        self.value, self.appended = (self.value or []) + rows, self.appended + len(rows)

    def put(self, rows):
        self.value, self.written = rows, self.written + len(rows)

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class Handle:
    def __init__(self):
        self.timers, self.list, self.state = set(), Held(), Held()

    def getListState(self, name, schema):
        return self.list

    def getValueState(self, name, schema):
        return self.state

    def registerTimer(self, ms):
        self.timers.add(ms)


class At:
    def __init__(self, ms):
        self.ms = ms

    def getCurrentWatermarkInMs(self):
        return self.ms


def test_rows_are_rewritten_at_most_once_a_tick():
    n, delay, handle = 1000, 400_000, Handle()
    tick = delay // keyed.WAKES
    processor = keyed.KeyedProcessor(keyed.ThrottledMean, "t bigint, seq bigint, value int", "source string, fire_ts timestamp, mean double", tick)
    processor.init(handle)
    out = []
    for i in range(2 * n):  # one reading a second, then only the clock goes on
        if i < n:
            rows = pd.DataFrame({"t": [i * 1_000_000], "seq": [i], "value": [1]})
            assert list(processor.handleInputRows(("k",), iter([rows]), At(0))) == []
        now = At(i * 1000 - delay)
        for due in sorted(t for t in handle.timers if t <= now.ms):
            handle.timers.remove(due)
            out += [r for pdf in processor.handleExpiredTimer(("k",), now, None) for r in pdf.to_dict("records")]
    assert handle.list.appended == n and handle.list.written <= n * keyed.WAKES and handle.list.value is None
    fired = [r["fire_ts"].value // 10**9 for r in out]
    assert fired == list(range(10, n + 10, 11)) and all(r["mean"] == 1 for r in out)


class Counted(Held):
    """Counts the calls, each of which costs a trip to the state store."""

    calls = 0

    def get(self):
        self.calls += 1
        return iter(self.value or [])

    def appendValue(self, row):
        self.calls += 1
        self.value = (self.value or []) + [row]

    def put(self, rows):
        self.calls += 1
        super().put(rows)

    def clear(self):
        self.calls += 1
        super().clear()


def test_many_short_lived_keys_share_their_state():
    n, handle, lists = 1000, Handle(), {}
    handle.getListState = lambda name, schema: lists.setdefault(name, Counted())
    processor = keyed.GroupProcessor(keyed.OrderTimeout, "t bigint, seq bigint, own_key string, kind string",
                                     keyed.ORDER_TIMEOUT.output_schema, 1000)
    processor.init(handle)
    # Orders made up here: one a second, every other one paid two seconds later, each row sent twice.
    rows = [(i * 1_000_000, 2 * i, f"o{i}", "create") for i in range(n)]
    rows += [((i + 2) * 1_000_000, 2 * i + 1, f"o{i}", "pay") for i in range(0, n, 2)]
    for _ in range(2):
        frame = pd.DataFrame(rows, columns=["t", "seq", "own_key", "kind"])
        assert list(processor.handleInputRows((1,), iter([frame]), At(0))) == []
    out, wakes = [], 0
    for now in (500_500, 501_500, 2_000_000):
        while due := [t for t in handle.timers if t <= now]:
            handle.timers.remove(min(due))
            wakes += 1
            out += [r for pdf in processor.handleExpiredTimer((1,), At(now), None) for r in pdf.to_dict("records")]
    assert sorted((r["order_id"], r["status"]) for r in out) == sorted((f"o{i}", "timeout" if i % 2 else "matched") for i in range(n))
    assert all(state.value is None for state in lists.values()) and not handle.timers
    assert sum(state.calls for state in lists.values()) <= 2 + 4 * wakes and wakes <= 6


class CountedMap:
    def __init__(self):
        self.value, self.calls = {}, 0

    def getValue(self, key):
        self.calls += 1
        return self.value.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.value[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self.value[key]


def test_users_that_are_remembered_cost_nothing_until_they_come_again():
    n, handle, waiting, users = 1000, Handle(), Counted(), CountedMap()
    handle.getListState = lambda name, schema: waiting
    handle.getMapState = lambda name, key, schema: users
    processor = keyed.TimelessGroupProcessor(keyed.FailedLogins, "t bigint, seq bigint, own_key bigint, outcome string",
                                             keyed.FAILED_LOGINS.output_schema, 1000)
    processor.init(handle)

    def drain(rows, now):
        frame = pd.DataFrame(rows, columns=["t", "seq", "own_key", "outcome"])
        assert list(processor.handleInputRows((1,), iter([frame]), At(0))) == []
        found = []
        while due := [t for t in handle.timers if t <= now]:
            handle.timers.remove(min(due))
            found += [r for pdf in processor.handleExpiredTimer((1,), At(now), None) for r in pdf.to_dict("records")]
        return [(r["user_id"], r["first_seq"]) for r in found]

    # Attempts made up here: everyone fails twice.
    assert drain([(i * 1000, i, i % n, "fail") for i in range(2 * n)], 10_000) == []
    assert len(users.value) == n and waiting.calls <= 5 and users.calls <= 2 * n
    before = waiting.calls + users.calls
    assert drain([(20_000_000, 2 * n, 7, "fail"), (21_000_000, 2 * n + 1, 8, "success")], 30_000) == [(7, 7)]
    assert waiting.calls + users.calls - before <= 7 and len(users.value) == n - 1
