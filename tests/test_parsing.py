from pyspark.sql import functions as F

from tidemark.functions.parse import behavior_fields, decimal_seconds_to_millis, key_line_fields
from tidemark.functions.text import space_tokens


def test_behavior_lines_valid_and_quarantined(spark):
    lines = [
        "u1,i1,c1,pv,1772409713",
        "u1,i1,c1,pv,1772409713,extra,fields",
        " u2,i2,c2, pv ,-5",
        "u3,i3,c3,pv,17724O9600",
        "u3,i3,c3,pv,1.7724e9",
        "u3,i3,c3,pv, 1772409713",
        "u3,i3,c3,pv,",
        "u3,i3,c3,pv,123456789012",
        "user,item,category,behavior,timestamp",
        "u4,i4,c4,pv",
        "",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")
    f = behavior_fields(F.col("value"))
    rows = df.select("id", f["user_id"], f["behavior"], F.unix_seconds(f["ts"]).alias("t"), f["error"]).orderBy("id").collect()
    assert rows[0][1:] == ("u1", "pv", 1772409713, None)
    assert rows[1][1:] == ("u1", "pv", 1772409713, None)
    assert rows[2][1:] == (" u2", " pv ", -5, None)
    for i in (3, 4, 5, 6, 7, 8):
        assert rows[i][1:] == (None, None, None, "bad_timestamp")
    assert rows[9][4] == "bad_line"
    assert rows[10][4] == "bad_line"


def test_key_line_seconds_are_truncated_to_millis(spark):
    cases = {
        "gate-1 1.001": ("gate-1", 1001, None),
        "gate-1 1.0009": ("gate-1", 1000, None),
        "gate-1 -1.0009": ("gate-1", -1000, None),
        "gate-1 7   ": ("gate-1", 7000, None),
        "GATE-2 12 extra": ("GATE-2", 12000, None),
        "gate-1  5": (None, None, "bad_seconds"),
        "gate-1\t5": (None, None, "bad_line"),
        "gate-1 abc": (None, None, "bad_seconds"),
        "gate-1 1.": (None, None, "bad_seconds"),
        "gate-1": (None, None, "bad_line"),
        "": (None, None, "bad_line"),
        " 5": ("", 5000, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    f = key_line_fields(F.col("value"))
    got = {r[0]: tuple(r[1:]) for r in df.select("value", f["key"], F.unix_millis(f["ts"]), f["error"]).collect()}
    assert got == cases


def test_decimal_seconds_do_not_round(spark):
    df = spark.createDataFrame([("1772409713.999999",), ("0.0005",)], "s string")
    got = [r[0] for r in df.select(decimal_seconds_to_millis(F.col("s"))).collect()]
    assert got == [1772409713999, 0]


def test_space_tokens_follow_single_space_split(spark):
    cases = {
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        "hello stream": ["hello", "stream"],
        "tab\tinside word": ["tab\tinside", "word"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r[0]: r[1] for r in df.select("value", space_tokens(F.col("value"))).collect()}
    assert got == cases


def test_seconds_past_the_last_timestamp_are_quarantined(spark):
    lines = ["gate-1 1772409600123456", "gate-1 9223372036854775807", "gate-1 253402300799.9", "gate-1 1772409600"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")
    f = key_line_fields(F.col("value"))
    rows = df.select("id", F.unix_seconds(f["ts"]).alias("t"), f["error"].alias("error")).orderBy("id").collect()
    assert [r.error for r in rows] == ["bad_seconds", "bad_seconds", None, None]
    assert rows[2].t == 253402300799 and rows[3].t == 1772409600
