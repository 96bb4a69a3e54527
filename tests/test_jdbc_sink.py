"""The JDBC upsert's merge rule and the rows it stages.

No database is started here: the staged rows are checked as a DataFrame, and the
merge statements as text.
"""

from tidemark.sinks.jdbc import _newest_any, merge_statement


def test_staged_rows_are_newest_per_key(spark):
    # Made-up clicks: a replayed copy, an older row arriving last, a null URL.
    rows = [("ann", "/a", 1), ("ann", "/b", 3), ("ann", "/b", 3), ("ann", "/c", 2),
            ("bob", None, 5), ("bob", "/x", 4)]
    df = spark.createDataFrame(rows, "user_name string, url string, seq bigint")
    got = sorted(tuple(r) for r in _newest_any(df, "user_name", "url", "seq").collect())
    assert got == [("ann", "/b", 3), ("bob", None, 5)]


def test_merge_only_replaces_older_versions():
    standard = merge_statement("latest_url", "latest_url_staging")
    assert "WHEN MATCHED AND s.seq > t.seq THEN UPDATE" in standard
    assert "WHEN NOT MATCHED THEN INSERT (user_name, url, seq)" in standard
    mysql = merge_statement("latest_url", "latest_url_staging", dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE url = IF(VALUES(seq) > seq, VALUES(url), url)" in mysql
