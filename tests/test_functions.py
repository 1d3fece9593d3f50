"""Column expressions on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (cell_freight_with_tax, delivery_flag, first_word, freight_tax, freight_tax_rate,
                                freight_with_tax, full_name, last_word, line_revenue, money_text,
                                parse_order_timestamp, percent_text, plain_number, whole_number)


def test_freight_tax_from_threshold(spark):
    df = spark.createDataFrame([(Decimal("499.99"),), (Decimal("500"),), (None,)], "f decimal(18,4)")
    rows = df.select(freight_tax_rate("f").alias("r"), freight_tax("f").alias("t"),
                     freight_with_tax("f").alias("w")).collect()
    assert [r["r"] for r in rows] == [0.0, 0.10, 0.0]
    assert [r["t"] for r in rows] == [Decimal("0"), Decimal("50.0000"), Decimal("0")]
    assert [r["w"] for r in rows] == [Decimal("499.9900"), Decimal("550.0000"), None]


def test_cell_freight_with_tax_is_on_the_sum(spark):
    # Two lines of 300 freight in one cell: 600 reaches the threshold, so 660.
    df = spark.createDataFrame([(Decimal("300"),), (Decimal("300"),)], "f decimal(18,4)")
    row = df.agg(F.sum("f").alias("s")).select(cell_freight_with_tax("s").alias("w")).first()
    assert row["w"] == Decimal("660.0000")
    assert df.select(freight_tax("f").alias("t")).agg(F.sum("t")).first()[0] == 0


def test_delivered_is_a_substring_match(spark):
    df = spark.createDataFrame([("Shipped",), ("Closed",), ("Incomplete",), (None,), (" DELIVERED",)], "s string")
    assert [r[0] for r in df.select(delivery_flag("s")).collect()] == [1, 0, 1, 0, 1]


def test_contact_name_split(spark):
    df = spark.createDataFrame([("Ana de Soto",), ("Kim",), ("   ",), (None,)], "n string")
    rows = df.select(first_word("n").alias("f"), last_word("n").alias("l")).collect()
    assert [(r["f"], r["l"]) for r in rows] == [("Ana", "Soto"), ("Kim", "Kim"), (None, None), (None, None)]


def test_whole_numbers(spark):
    df = spark.createDataFrame([("7",), ("7.0",), ("7.5",), ("ABCDE",), ("",), (" 17.00 ",), (None,)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [7, 7, None, None, None, 17, None]


def test_plain_numbers(spark):
    df = spark.createDataFrame([("123.45",), ("1,234.50",), ("",), ("-0.5",), (".25",), ("n/a",)], "s string")
    assert [r[0] for r in df.select(plain_number("s")).collect()] == [
        Decimal("123.4500"), None, None, Decimal("-0.5000"), Decimal("0.2500"), None]


def test_order_timestamps(spark):
    df = spark.createDataFrame([("2022-05-30 18:48:42.123456",), ("2022-05-30 18:48:42",), ("01/22/2021",),
                                ("n/a",), ("02/30/2021",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_order_timestamp("s")).collect()]
    assert got == [dt.datetime(2022, 5, 30, 18, 48, 42, 123456), dt.datetime(2022, 5, 30, 18, 48, 42),
                   dt.datetime(2021, 1, 22), None, None, None]


def test_line_revenue_rounds_half_up_in_decimals(spark):
    df = spark.createDataFrame([(284.11, 5, 0.05), (10.0, 3, None), (0.0001, 1, 0.5)], "p double, q int, d double")
    got = [r[0] for r in df.select(line_revenue("p", "q", "d")).collect()]
    assert got == [Decimal("1349.5225"), Decimal("30.0000"), Decimal("0.0001")]


def test_report_text(spark):
    df = spark.createDataFrame([(Decimal("1234.505"), 0.15), (Decimal("1234.515"), 0.0), (Decimal("0.125"), 0.125)],
                               "m decimal(18,4), d double")
    rows = df.select(money_text("m").alias("m"), percent_text("d").alias("p")).collect()
    assert [r["m"] for r in rows] == ["$1,234.50", "$1,234.52", "$0.12"]
    assert [r["p"] for r in rows] == ["15%", "0%", "12%"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", None]


def test_other_report_formats(spark):
    from starmart.functions import date_text, number_text
    df = spark.createDataFrame([(Decimal("1234.5"), 0.0525, dt.datetime(2006, 1, 15, 17, 3))],
                               "m decimal(18,4), p double, t timestamp_ntz")
    row = df.select(money_text("m", 0).alias("m"), number_text("m").alias("n"), percent_text("p", 1).alias("p"),
                    date_text("t").alias("d")).first()
    assert (row["m"], row["n"], row["p"], row["d"]) == ("$1,234", "1,234", "5.2%", "2006-01-15")
