"""Column expressions on small made-up rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import money, payout
from larder.functions.times import parse_iso_wall_clock, parse_second_text, time_of_day


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {dtype}")


def test_json_validity(spark):
    texts = ['{"a": 1}', '[1, 2]', 'null', '"x"', '12', '{"a": 1} x', '[1] 2', '{"a": ', '', 'nope',
             '{"a":1}\n', '\n\t[1]', '"hello world"', '{"a":1}{"b":2}', '1,2', '1,"end of text"', '{"a":1,"a":2}']
    got = [r[0] for r in one_col(spark, texts).select(J.is_json_text(F.col("s"))).collect()]
    assert got == [True] * 5 + [False] * 5 + [True] * 3 + [False] * 3 + [True]


def test_page_shapes(spark):
    bodies = ['[{"x": 1}, {"x": 2}]', '{"data": [{"x": 1}], "count": 1}', '{"result": [{"x": 3}]}',
              '{"other": [1]}', '{"data": null, "result": [{"x": 4}]}', '[]', '7']
    df = one_col(spark, bodies).select(F.size(J.page_records(J.parse_json_text(F.col("s")))).alias("n"))
    assert [r.n for r in df.collect()] == [2, 1, 1, 0, 1, 0, 0]


def test_number_and_string_kinds(spark):
    df = one_col(spark, ['{"v": 12.5}', '{"v": "12.5"}', '{"v": 3}', '{"v": null}', '{}', '{"v": 2.0}'])
    v = J.parse_json_text(F.col("s"))
    rows = df.select(J.is_number(J.field(v, "$.v")).alias("num"), J.is_integer(J.field(v, "$.v")).alias("int"),
                     J.string_field(v, "$.v").alias("str")).collect()
    assert [(r.num, r.int, r.str) for r in rows] == [
        (True, False, None), (False, False, "12.5"), (True, True, None),
        (False, False, None), (False, False, None), (True, False, None)]


def test_iso_wall_clock(spark):
    texts = ["2022-10-01 10:00:00", "2022-10-04T08:00:00Z", "2022-10-01 10:00:00.123456",
             "2022-10-01T10:00:00+03:00", "2022", "yesterday", "2022-13-01 10:00:00", ""]
    got = [r[0] for r in one_col(spark, texts).select(parse_iso_wall_clock(F.col("s"))).collect()]
    assert got[:4] == [dt.datetime(2022, 10, 1, 10), dt.datetime(2022, 10, 4, 8),
                       dt.datetime(2022, 10, 1, 10, 0, 0, 123456), dt.datetime(2022, 10, 1, 10)]
    assert got[4:] == [None, None, None, None]


def test_exact_second_text_only(spark):
    texts = ["2022-10-01 10:00:00", "2022-10-01T10:00:00", "2022-10-01 10:00:00.5"]
    got = [r[0] for r in one_col(spark, texts).select(parse_second_text(F.col("s"))).collect()]
    assert got == [dt.datetime(2022, 10, 1, 10), None, None]


def test_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 1, 8, 5, 3),), (dt.datetime(2022, 1, 1, 8, 5, 3, 120),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(time_of_day(F.col("t"))).collect()] == ["08:05:03", "08:05:03.000120"]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("150.025"),), (Decimal("-150.025"),), (Decimal("0.004"),)],
                               "m decimal(20,3)")
    assert [r[0] for r in df.select(money(F.col("m"))).collect()] == [
        Decimal("150.03"), Decimal("-150.03"), Decimal("0.00")]


def test_rating_tier_boundaries(spark):
    rows = [(Decimal(r), Decimal("1000")) for r in ["3.99", "4.0", "4.49", "4.5", "4.89", "4.9", "5"]]
    df = spark.createDataFrame(rows, "rate decimal(10,4), s decimal(14,2)")
    got = [r[0] for r in df.select(money(payout(F.col("s"), F.col("rate")))).collect()]
    assert got == [Decimal(x) for x in ["100.00", "150.00", "150.00", "175.00", "175.00", "200.00", "200.00"]]
    big = spark.createDataFrame([(Decimal("4.2"), Decimal("10000"))], "rate decimal(10,4), s decimal(14,2)")
    assert big.select(money(payout(F.col("s"), F.col("rate")))).first()[0] == Decimal("700.00")
