"""Wire-line parsing (strict and compatible) and encoding."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tubewatch.functions import wire

T = 1660715939000
T_MICROS = T * 1000

# Made-up snapshot lines covering each parser rule.
LINES = {
    "plain": f"0,Plain,2022-08-01,100,10,1,{T}",
    "quoted": f'1,"A ""big"", day",2022-08-01,100,10,1,{T}',
    "spaces": f"2, Tập 2 ,2022-8-5,100,10,1,{T}",
    "ids": f"3,Ids,2022-08-01,100,10,1,{T},v3,UC0",
    "bad_likes": f"4,Bad likes,2022-08-01,100,x,1,{T}",
    "huge": f"5,Huge,2022-08-01,2147483648,10,1,{T}",
    "no_comments": f"6,No comments,2022-08-01,100,10,,{T}",
    "padded": f"7,Padded,2022-08-01, 100,10,1,{T}",
    "no_stamp": "8,No stamp,2022-08-01,100,10,1,",
    "seconds": "9,Seconds,2022-08-01,100,10,1,1660715939",
    "rollover": f"10,Rollover,2022-02-30,100,10,1,{T}",
    "letter": f"11,Letter,20x2-08-01,100,10,1,{T}",
    "slashes": f"12,Slashes,01/08/2022,100,10,1,{T}",
    "short": "13,Short,2022-08-01,100",
    "open_quote": '14,"Open quote',
    "empty_title": f"15,,2022-08-01,100,10,1,{T}",
    "empty": "",
    "header": "Index,Title,Published_date,Views,Likes,Comments,Timestamp",
    "backslash": f"16,a\\b,2022-08-01,100,10,1,{T}",
}

D0801 = dt.date(2022, 8, 1)

STRICT = {
    "plain": (0, "Plain", D0801, 100, 10, 1, T_MICROS, None, None),
    "quoted": (1, 'A "big", day', D0801, 100, 10, 1, T_MICROS, None, None),
    "spaces": (2, " Tập 2 ", dt.date(2022, 8, 5), 100, 10, 1, T_MICROS, None, None),
    "ids": (3, "Ids", D0801, 100, 10, 1, T_MICROS, "v3", "UC0"),
    "huge": (5, "Huge", D0801, 2147483648, 10, 1, T_MICROS, None, None),
    "no_comments": (6, "No comments", D0801, 100, 10, None, T_MICROS, None, None),
    "seconds": (9, "Seconds", D0801, 100, 10, 1, 1660715939 * 1000, None, None),
    "empty_title": (15, "", D0801, 100, 10, 1, T_MICROS, None, None),
    "backslash": (16, "a\\b", D0801, 100, 10, 1, T_MICROS, None, None),
}

COMPAT = {
    "plain": (0, "Plain", D0801, 100, 10, 1, T_MICROS),
    "quoted": (1, 'A "big", day', D0801, 100, 10, 1, T_MICROS),
    "spaces": (2, " Tập 2 ", dt.date(2022, 8, 5), 100, 10, 1, T_MICROS),
    "ids": (3, "Ids", D0801, 100, 10, 1, T_MICROS),
    "bad_likes": (4, "Bad likes", D0801, 100, 0, 0, None),
    "huge": (5, "Huge", D0801, 0, 0, 0, None),
    "no_comments": (6, "No comments", D0801, 100, 10, 0, None),
    "padded": (7, "Padded", D0801, 0, 0, 0, None),
    "no_stamp": (8, "No stamp", D0801, 100, 10, 1, None),
    "seconds": (9, "Seconds", D0801, 100, 10, 1, 1660715939 * 1000),
    "rollover": (10, "Rollover", dt.date(2022, 3, 2), 100, 10, 1, T_MICROS),
    "letter": (11, "Letter", None, 0, 0, 0, None),
    "empty_title": (15, "", D0801, 100, 10, 1, T_MICROS),
    "header": (0, None, None, 0, 0, 0, None),
    "backslash": (16, "a\\b", D0801, 100, 10, 1, T_MICROS),
}


def _frame(spark):
    return spark.createDataFrame(list(LINES.items()), "case STRING, value STRING")


def _collect(df, cols):
    out = df.select("case", "reason", *[F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c)
                                         for c in cols]).collect()
    return {r["case"]: r for r in out}


def test_strict_parser(spark):
    cols = ["index", "title", "published_date", "views", "likes", "comments", "timestamp",
            "video_id", "channel_id"]
    got = _collect(wire.parse_strict(_frame(spark)), cols)
    for case in LINES:
        row = got[case]
        if case in STRICT:
            assert row["reason"] is None, (case, row["reason"])
            assert tuple(row[c] for c in cols) == STRICT[case], case
        else:
            assert row["reason"] is not None, case
            assert all(row[c] is None for c in cols), case


def test_strict_accept_flag_matches_parser(spark):
    df = wire.parse_strict(_frame(spark)).select(
        "case", F.col("reason").isNull().alias("a"), wire.accepted_strict(F.col("value")).alias("b"))
    for r in df.collect():
        assert r["a"] == r["b"], r["case"]


def test_compat_parser(spark):
    cols = ["index", "title", "published_date", "views", "likes", "comments", "timestamp"]
    got = _collect(wire.parse_compat(_frame(spark)), cols)
    for case in LINES:
        row = got[case]
        if case in COMPAT:
            assert row["reason"] is None, (case, row["reason"])
            assert tuple(row[c] for c in cols) == COMPAT[case], case
        else:
            assert row["reason"] is not None, case


def test_compat_crawl_date_is_utc(spark):
    df = wire.parse_compat(spark.createDataFrame([("0,x,2022-08-01,1,1,1,1660780799999",)], "value STRING"))
    assert df.first()["crawl_date"] == dt.date(2022, 8, 17)


def test_encode_quotes_only_when_needed(spark):
    df = spark.createDataFrame([(1, 'say "hi", ok', None)], "i INT, t STRING, n BIGINT")
    line = df.select(wire.encode_line(F.col("i"), F.col("t"), F.lit(None).cast("date"), F.col("n"),
                                      F.col("n"), F.col("n"), F.lit(5).cast("long"))).first()[0]
    assert line == '1,"say ""hi"", ok",,,,,5'


titles = st.text(alphabet=st.sampled_from(list('ab ,"\\\r\nTập🎮é')), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(titles, min_size=1, max_size=6))
def test_strict_parse_inverts_encode(spark, sample):
    rows = [(i, t) for i, t in enumerate(sample)]
    df = spark.createDataFrame(rows, "index INT, title STRING").select(
        "index", "title", F.lit(dt.date(2024, 3, 1)).alias("published_date"),
        F.lit(7).cast("long").alias("views"), F.lit(None).cast("long").alias("likes"),
        F.lit(0).cast("long").alias("comments"), F.timestamp_millis(F.lit(T)).alias("timestamp"),
        F.lit("vid").alias("video_id"), F.lit("UCx").alias("channel_id"))
    lines = df.select("index", "title", wire.encode_history_line().alias("value"))
    back = wire.parse_strict(lines).collect()
    for r in back:
        assert r["reason"] is None
        assert r["title"] == sample[r["index"]]
        assert r["likes"] is None and r["views"] == 7 and r["video_id"] == "vid"
