import pytest
from pyspark.sql import functions as F

from scorestream.functions.grammar import is_valid_line, parsed_fields

CASES = [
    ("1 2 3 4", True),
    ("1\t2\t3\t4", True),
    ("1 2 3 4  ", True),
    ("1 2 3 4\r", True),
    ("1 2 +3 4", True),
    ("1 2 -3 4", True),
    (" 1 2 3 4", False),
    ("1  2 3 4", False),
    ("1 2 3 4 5", False),
    ("", False),
    ("1,2,3,4", False),
    ("1  3 4", False),
    ("1 2 3.0 4", False),
    ("1 2 3\x01 4", False),
    ("1 2 2147483648 4", False),
    ("1 2 ٣ 4", False),
    ("1 2 3 4", False),
    ("user team score timestamp", False),
    ("1 2 3 4\u0085", False),
    ("9223372036854775807 2 3 9223372036854775807", True),
    ("9223372036854775808 2 3 4", False),
    ("0000000000000000000001 2 -2147483648 4", True),
    ("1 2147483648 3 4", False),
    (None, False),
]


def test_line_grammar(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    got = {r.i: r.ok for r in df.select("i", is_valid_line(F.col("value")).alias("ok")).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] is expected, repr(value)


def test_fields_parse_by_value(spark):
    df = spark.createDataFrame([("+7 -3 +5 0010\t ",)], "value string")
    f = parsed_fields(F.col("value"))
    r = df.select(*[c.alias(n) for n, c in f.items()]).first()
    assert (r.user_id, r.team_id, r.score, r.ts_ms) == (7, -3, 5, 10)


@pytest.mark.parametrize("line", ["7 -3 5 10", "7\t-3 5 10", "7 -3\x0B5\f10 ", "7 -3 5\r10", "7 -3 5 10\n", "7\t-3\t5\t10"])
def test_fields_part_at_any_whitespace(spark, line):
    fields = parsed_fields(F.col("value"))
    found = spark.createDataFrame([(line,)], "value string").select(*fields.values())
    assert tuple(found.first()) == (7, -3, 5, 10)


def test_negative_duration_rejected():
    from scorestream.functions.timefn import millis

    with pytest.raises(ValueError):
        millis(-1)
