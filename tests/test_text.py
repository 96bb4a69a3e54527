import pytest

from tests.compare import assert_same, duck
from tidemark.functions.text import split_fields, tokens
from tidemark.plans import text

CASES = ["tokenize_lines", "word_count_file", "running_word_count", "expand_by_rule"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(text, name)(spark, root), duck(root), getattr(text, f"{name.upper()}_SQL"))


def test_token_boundaries(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), ("\tx \t ",), (" lead",), (None,)], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [["a", "", "b"], [""], [], ["\tx", "\t"], ["", "lead"], None]


def test_comma_fields(spark):
    df = spark.createDataFrame([("a,b,,",), (",,",), ("",), (",a",)], "v string")
    got = [r[0] for r in df.select(split_fields("v", ",")).collect()]
    assert got == [["a", "b"], [], [""], ["", "a"]]


def test_word_count_of_known_lines(spark):
    # Search phrases made up for the test.
    lines = spark.createDataFrame([("red kettle",), ("kettle lid red",), ("garden hose",)], "value string")
    got = {r["word"]: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"red": 2, "kettle": 2, "lid": 1, "garden": 1, "hose": 1}
