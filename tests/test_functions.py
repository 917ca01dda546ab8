import itertools
import math
import re
from datetime import UTC, datetime, timedelta, timezone
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, transform

from tests.helpers import collect_single_row, collect_records, utc
from wattshed.functions import csv_text
from wattshed.functions.instants import (
    may_be_within_bounds,
    parse_instant,
    parse_loose_instant,
)
from wattshed.functions.local_time import local_hour, local_season
from wattshed.functions.measures import finite
from wattshed.functions.smoothing import Smoother
from wattshed.functions.statistics import pearson, weighted_mean


@pytest.fixture
def apply(spark):
    def run(function, values, data_type="string"):
        df = spark.createDataFrame(list(enumerate(values)), f"i int, value {data_type}")
        return [
            row["out"]
            for row in collect_records(df.withColumn("out", function(df.value)), "i")
        ]

    return run


def test_lenient_parser_preserves_fractional_seconds_and_rejects_invalid_timestamps(
    apply,
):
    expected = {
        "2024-07-01T10:00": "2024-07-01T10:00:00",
        "2024-07-01 12:00+02": "2024-07-01T10:00:00",
        "2024-07-01T09:30:00-0030": "2024-07-01T10:00:00",
        "2024-07-01T15:45:00+05:45": "2024-07-01T10:00:00",
        "2024-07-01T10:00:00.5Z": "2024-07-01T10:00:00.500000",
        "1969-12-31T23:59:59.999999-01": "1970-01-01T00:59:59.999999",
        # This time falls in a DST gap in the test session's time zone.
        "2024-03-10T02:30": "2024-03-10T02:30:00",
    }
    invalid = [
        None,
        "",
        "2024-07-01",
        "2024-07-01T10",
        "2024-02-30T10:00",
        "2024-07-01T24:00",
    ]
    suffixes = [
        ".5",
        ":00.",
        ":00.1234567",
        ":60",
        "+2",
        "+24",
        "+02:",
        "+0260",
        " Z",
        "Z\n",
    ]
    invalid += [f"2024-07-01T10:00{suffix}" for suffix in suffixes]
    parsed = apply(parse_loose_instant, [*expected, *invalid])
    assert parsed == [*map(utc, expected.values()), *[None] * len(invalid)]


@pytest.mark.parametrize("time_of_day", ["00:00:00", "22:00:00", "23:59:59"])
def test_string_range_filter_keeps_period_boundaries_in_any_format(spark, time_of_day):
    start = utc(f"2024-01-01T{time_of_day}")
    end = utc(f"2024-02-29T{time_of_day}")
    in_range = [
        timestamp.astimezone(timezone(timedelta(minutes=offset))).isoformat(separator)
        for timestamp in (start, end - timedelta(seconds=1))
        for offset in (-1439, 0, 1439)
        for separator in "T "
    ]
    out_of_range = ["2023-12-30T23:59:59Z", "2024-03-02 00:00:00", "n/a", "", None]
    df = spark.createDataFrame(
        [(text,) for text in in_range + out_of_range], "datetime string"
    )
    filtered_rows = collect_records(
        df.filter(may_be_within_bounds("datetime", (start, end))), "datetime"
    )
    assert [row["datetime"] for row in filtered_rows] == sorted(in_range)


def test_equivalent_formats_parse_to_same_timestamp(apply):
    timestamp_strings = [
        "2024-07-01T10:00:00Z",
        "2024-07-01 10:00:00",
        "2024-07-01T10:00:00+00:00",
        "2024-07-01T10:00:00-00:00",
        "2024-07-01 12:00:00+02:00",
        "2024-07-01T09:30:00-00:30",
    ]
    assert set(apply(parse_instant, timestamp_strings)) == {utc("2024-07-01T10:00:00")}


def reference_parse_timestamp(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?"
    try:
        timestamp = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def test_parsing_fuzzed_timestamps_matches_strict_reference_parser(apply):
    # Synthetic inputs: every single-character edit of a few valid strings, plus many double edits.
    def generate_edits(text):
        for pos, n_deleted, inserted in itertools.product(
            range(len(text) + 1), (0, 1), [*"069-+:. TZt\n٣é", ""]
        ):
            yield text[:pos] + inserted + text[pos + n_deleted :]

    valid = ["2024-02-29T23:59:59", "2023-12-31 00:15:00Z", "2024-07-01T12:30:45+01:30"]
    single_edits = sorted({edited for text in valid for edited in generate_edits(text)})
    double_edits = [
        edited
        for text in Random(1).sample(single_edits, 40)
        for edited in generate_edits(text)
    ]
    texts = single_edits + double_edits
    parsed = dict(zip(texts, apply(parse_instant, texts)))
    assert parsed == {text: reference_parse_timestamp(text) for text in texts}


def test_non_finite_values_become_null(apply):
    values = [1.5, -2.0, 0.0, None, math.nan, math.inf, -math.inf]
    assert apply(finite, values, "double") == [1.5, -2.0, 0.0, None, None, None, None]


def test_local_hour_repeats_when_dst_ends(apply):
    timestamps = [
        utc("2023-10-29T00:30:00"),
        utc("2023-10-29T01:30:00"),
        utc("2023-10-29T02:30:00"),
    ]
    assert apply(
        lambda ts: local_hour(ts, "Europe/Brussels"), timestamps, "timestamp"
    ) == [2, 2, 3]


def test_seasons_change_at_local_midnight(apply):
    timestamps = [
        "2024-02-29T22:59:59",
        "2024-02-29T23:00:00",
        "2024-05-31T22:00:00",
        "2024-11-30T22:59:59",
    ]
    seasons = apply(
        lambda ts: local_season(ts, "Europe/Brussels"),
        map(utc, timestamps),
        "timestamp",
    )
    assert seasons == ["winter", "spring", "summer", "autumn"]


def test_fields_are_split_and_unquoted(apply):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", c ,"say ""hi""",""': ["a,b", " c ", 'say "hi"', ""],
        '"cut': None,
        'a"b,c': None,
        '"a"b,c': None,
        '"' + 'x""' * 50_000 + '"' + ",y" * 50_000: ['x"' * 50_000, *["y"] * 50_000],
    }
    fields = apply(
        lambda line: transform(csv_text.split_fields(line), csv_text.unquote), expected
    )
    assert fields == list(expected.values())


def test_parse_number_accepts_only_finite_decimal_literals(apply):
    valid = ["1", "-1.5", "+.5", "2.", "1E3"]
    assert apply(csv_text.parse_number, valid) == [1, -1.5, 0.5, 2, 1000]
    invalid = [
        "",
        "NA",
        "NaN",
        "Infinity",
        "#ERR",
        " 1",
        "1 ",
        "1\n",
        "1d",
        "0x1p3",
        "1e999",
        ".",
        None,
    ]
    assert set(apply(csv_text.parse_number, invalid)) == {None}


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, None), (None, 0.0)], 1.0),
        ([(0.1, float(n)) for n in range(77)], None),
        ([(5.0, 1.0), (5.0, 2.0), (6.0, None)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "x double, y double")
    assert collect_single_row(df.agg(pearson("x", "y").alias("r"))) == pytest.approx(
        {"r": expected}
    )


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0), (3.0, 0.5), (None, 9.0)], "x double, w double"
    )
    assert df.agg(weighted_mean("x", "w")).first()[0] == 1.0


def test_smoother_matches_direct_kernel_weighting(spark):
    rng = np.random.default_rng(0)
    days = np.sort(rng.choice(np.arange(19_700, 19_900), 90, replace=False))
    values = rng.random(90)
    weights = rng.random(90) + 0.1
    df = spark.createDataFrame(
        list(zip(days.tolist(), values.tolist(), weights.tolist())),
        "day int, y double, w double",
    ).withColumn("key", col("day") * 0)
    smoothed_df = df.withColumn("s", Smoother(("key",), "day", 10).mean(df.y, df.w))
    kernel = np.clip(1 - ((days[:, None] - days) / 10) ** 2, 0, None) * weights
    expected = kernel @ values / kernel.sum(axis=1)
    assert [row["s"] for row in collect_records(smoothed_df, "day")] == pytest.approx(
        expected, abs=1e-7
    )
