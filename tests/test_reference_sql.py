"""Each query against reference SQL run by DuckDB over the same tables."""

import pytest

from tidemark.plans import clicks, logins, orders
from tests.compare import assert_same, duck

CASES = {
    (clicks, "project_user"): clicks.PROJECT_USER_SQL,
    (clicks, "filter_user_prefix"): clicks.FILTER_USER_PREFIX_SQL,
    (clicks, "unpivot_visit"): clicks.UNPIVOT_VISIT_SQL,
    (clicks, "url_views_arrival_window"): clicks.URL_VIEWS_ARRIVAL_WINDOW_SQL,
    (clicks, "tumbling_key_count"): clicks.TUMBLING_KEY_COUNT_SQL,
    (clicks, "tumbling_count_closed_end"): clicks.TUMBLING_COUNT_CLOSED_END_SQL,
    (clicks, "hot_pages"): clicks.HOT_PAGES_SQL,
    (clicks, "early_window_count"): clicks.EARLY_WINDOW_COUNT_SQL,
    (clicks, "bounded_disorder_count"): clicks.BOUNDED_DISORDER_COUNT_SQL,
    (clicks, "ordered_input_count"): clicks.ORDERED_INPUT_COUNT_SQL,
    (clicks, "split_late_rows"): clicks.SPLIT_LATE_ROWS_SQL,
    (clicks, "late_window_rows"): clicks.LATE_WINDOW_ROWS_SQL,
    (clicks, "allowed_lateness_count"): clicks.ALLOWED_LATENESS_COUNT_SQL,
    (clicks, "arrival_followup"): clicks.ARRIVAL_FOLLOWUP_SQL,
    (clicks, "latest_url_per_user"): clicks.LATEST_URL_PER_USER_SQL,
    (clicks, "control_filter_visits"): clicks.CONTROL_FILTER_VISITS_SQL,
    (orders, "order_timeout_detection"): orders.ORDER_TIMEOUT_DETECTION_SQL,
    (orders, "union_feeds"): orders.UNION_FEEDS_SQL,
    (orders, "union_watermarked"): orders.UNION_WATERMARKED_SQL,
    (orders, "order_payment_equi_join"): orders.ORDER_PAYMENT_EQUI_JOIN_SQL,
    (orders, "shipment_interval_join"): orders.SHIPMENT_INTERVAL_JOIN_SQL,
    (logins, "account_takeover_report"): logins.ACCOUNT_TAKEOVER_REPORT_SQL,
    (logins, "login_failure_detection"): logins.LOGIN_FAILURE_DETECTION_SQL,
    (logins, "login_failure_runs"): logins.LOGIN_FAILURE_RUNS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", sorted(CASES, key=lambda c: c[1]),
                         ids=lambda v: v if isinstance(v, str) else None)
def test_matches_reference_sql(spark, data_root, scale, module, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(module, name)(spark, root), duck(root), CASES[(module, name)])
