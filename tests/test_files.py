"""Raw text and CSV files: exact per-file line numbers, whatever the splits."""

import os
import tempfile

import pytest

from tidemark.operators.scan import WHOLE_KEY_ROWS_CONF
from tidemark.sources import files
from tidemark.sources import topic


def _write(folder, name, lines, final_newline=True):
    text = "\n".join(lines) + ("\n" if final_newline else "")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.mark.parametrize("whole_key_rows", ["1048576", "0"])
def test_line_numbers_survive_splitting(spark, whole_key_rows):
    # Made-up files: empty and space-only lines, a long file split into many tiny
    # tasks, a file whose last line has no line break.
    folder = tempfile.mkdtemp(prefix="lines-")
    long_lines = [f"line {i} " + "x" * (i % 37) for i in range(400)] + ["", "  ", "end"]
    short_lines = ["a b", "", "c"]
    _write(folder, "long.txt", long_lines)
    _write(folder, "short.txt", short_lines, final_newline=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set(WHOLE_KEY_ROWS_CONF, whole_key_rows)
    try:
        got = {(os.path.basename(r["file_name"]), r["line_no"], r["value"])
               for r in files.read_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset(WHOLE_KEY_ROWS_CONF)
    want = {("long.txt", i + 1, v) for i, v in enumerate(long_lines)}
    want |= {("short.txt", i + 1, v) for i, v in enumerate(short_lines)}
    assert got == want


def test_behavior_csv_file(spark):
    # Made-up CSV lines: valid, too few fields, a bad number.
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "part-1.csv", ["1,2,3,pv,100", "1,2,3,pv", "4,5,6,buy,x", "7,8,9,cart,200"])
    parsed = files.read_behavior_csv(spark, folder)
    ok = sorted((r["line_no"], r["user_id"], r["behavior"]) for r in
                topic.valid(parsed, ["line_no", "user_id", "behavior"]).collect())
    assert ok == [(1, "1", "pv"), (4, "7", "cart")]
    assert sorted(r["line_no"] for r in files.quarantined_lines(parsed).collect()) == [2, 3]
