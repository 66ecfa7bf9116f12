"""Column expressions on small built rows, odd values included. Texts and
place names are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hazardgeo.functions import (
    capitalize,
    country_of,
    lower_tokens,
    marker_color,
    parse_published,
    split_regions,
    tokens,
)
from hazardgeo.functions.time import iso_bound


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_published_accepts_iso_forms_only(spark):
    values = [
        "2024-01-08T10:00:00Z",
        "2024-01-08T10:00:00+02:00",
        "2024-01-08T10:00:00.250Z",
        "2024-01-08",
        "2024",
        "",
        "not available",
        "08/01/2024 10:00",
        "2024-02-30T00:00:00Z",
        None,
    ]
    got = one_column(spark, values, parse_published)
    assert got[:4] == [
        dt.datetime(2024, 1, 8, 10, 0),
        dt.datetime(2024, 1, 8, 8, 0),
        dt.datetime(2024, 1, 8, 10, 0, 0, 250000),
        dt.datetime(2024, 1, 8, 0, 0),
    ]
    assert got[4:] == [None] * 6


def test_capitalize_lowers_the_rest(spark):
    got = one_column(spark, ["wildfire", "FLOOD", "forest fire", "", None], capitalize)
    assert got == ["Wildfire", "Flood", "Forest fire", "", None]


def test_country_is_text_after_last_comma_space(spark):
    got = one_column(spark, ["Paris, Texas", "A, B, C", "Tokyo", "A,B", None], country_of)
    assert got == ["Texas", "C", "Tokyo", "A,B", None]


def test_split_regions_strips_unicode_space_and_keeps_order(spark):
    text = "Paris\r\n  Lyon \n\n\tNice \nParis\n   \n"
    got = one_column(spark, [text, "", None], split_regions)
    assert got == [["Paris", "Lyon", "Nice", "Paris"], [], []]


def test_marker_color_is_exact_and_gray_otherwise(spark):
    got = one_column(spark, ["flood", "volcano", "Flood", "storm", None], marker_color)
    assert got == ["blue", "darkred", "gray", "gray", "gray"]


def test_tokens_are_letter_digit_underscore_runs(spark):
    got = one_column(spark, ["Flood-hit São_Paulo 12x, é!", None, ""], tokens)
    assert got == [["Flood", "hit", "São_Paulo", "12x", "é"], [], []]
    lowered = one_column(spark, ["FLOOD-Hit ÉTÉ", None], lower_tokens)
    assert lowered == [["flood", "hit", "été"], []]


def test_iso_bound_writes_microseconds_only_when_set():
    at = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
    assert iso_bound(at, 7) == "2024-03-01T00:00:00"
    assert iso_bound(at.replace(microsecond=5), 1) == "2024-03-07T00:00:00.000005"
