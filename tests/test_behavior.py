import pytest

from tidemark.plans import behavior as b
from tests.compare import assert_same, duck

CASES = {
    "hot_items_report": b.HOT_ITEMS_REPORT_SQL,
    "cold_items_report": b.COLD_ITEMS_REPORT_SQL,
    "hot_items_dedup": b.HOT_ITEMS_DEDUP_SQL,
    "item_views_sliding": b.ITEM_VIEWS_SLIDING_SQL,
    "unique_visitors_hourly": b.UNIQUE_VISITORS_HOURLY_SQL,
    "page_views_hourly": b.PAGE_VIEWS_HOURLY_SQL,
    "lateness_audit": b.LATENESS_AUDIT_SQL,
    "lateness_by_hour": b.LATENESS_BY_HOUR_SQL,
    "filter_behavior": b.FILTER_BEHAVIOR_SQL,
    "route_by_behavior": b.ROUTE_BY_BEHAVIOR_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(b, name)(spark, root), duck(root), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_stay_within_bounds(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    exact = {r[0]: r[1] for r in duck(root).execute(
        f"SELECT window_start, uv FROM ({b.UNIQUE_VISITORS_HOURLY_SQL})").fetchall()}
    exact = {k.replace(tzinfo=None): v for k, v in exact.items()}
    hll = {r["window_start"]: r["uv"] for r in b.unique_visitors_hll(spark, root).collect()}
    bloom = {r["window_start"]: r["uv"] for r in b.unique_visitors_bloom(spark, root).collect()}
    assert set(hll) == set(exact) == set(bloom)
    for w, n in exact.items():
        assert abs(hll[w] - n) <= max(2, 0.05 * n)
        assert bloom[w] <= n
        assert bloom[w] >= (1 if n >= 1 else 0)
        assert bloom[w] >= 0.98 * n
