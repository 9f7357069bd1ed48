"""Tests for column expressions. The malformed inputs are synthetic."""

import html
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from puddlecast.functions.envelopes import READING_ITEMS_SCHEMA, parse_envelope_items
from puddlecast.functions.formatting import escape_html, millimetres
from puddlecast.functions.labels import decode_label, encode_label
from puddlecast.functions.parsing import (
    finite_decimal,
    form_time,
    is_service_time,
    iso_date,
    written_time,
)
from puddlecast.functions.times import (
    to_epoch_seconds,
    from_epoch_seconds,
    second_of_day,
)
from puddlecast.sources.tables import create_small_dataframe
from tests.awkward_data import (
    MALFORMED_BODIES,
    INVALID_FORM_TIMESTAMPS,
    INVALID_TIMESTAMPS,
)
from tests.helpers import at, day


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_small_dataframe(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_service_timestamps_are_strictly_validated(apply):
    leap_day = ["2024-02-29T23:59:59Z"]
    assert apply(is_service_time, leap_day) + apply(written_time, leap_day) == [
        True,
        at("02-29 23:59:59"),
    ]
    assert set(
        apply(
            is_service_time,
            [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00Z", "2024-03-01T10:00:00+01:00"],
        )
    ) == {False}


def test_form_timestamps_are_month_first_with_optional_padding(apply):
    assert (
        apply(form_time, ["3/7/2024 8:05:41", "03/07/2024 08:05:41"])
        == [at("03-07 08:05:41")] * 2
    )
    assert set(
        apply(
            form_time,
            [*INVALID_FORM_TIMESTAMPS, "3/7/2024 8:5:41", "2024-03-07 08:05:41"],
        )
    ) == {None}


def test_iso_dates_are_strictly_validated(apply):
    assert apply(iso_date, ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-09 "]) == [
        day(29, 2),
        None,
        None,
        None,
    ]


def test_decimal_parsing_rejects_non_finite_and_malformed_values(apply):
    assert apply(finite_decimal, ["2e-1", "+0.2", ".4", "5.", "-3"]) == [
        0.2,
        0.2,
        0.4,
        5.0,
        -3.0,
    ]
    assert set(
        apply(
            finite_decimal,
            [None, "", ".", "NaN", "Infinity", "1e999", "0,2", " 0.2", "1d", "−1"],
        )
    ) == {None}


def test_timestamp_in_session_timezone_dst_gap_is_preserved(apply):
    dst_gap_timestamps = [at("03-10 02:30")]
    assert apply(second_of_day, dst_gap_timestamps, "timestamp_ntz") == [9000]
    assert (
        apply(
            lambda timestamp: from_epoch_seconds(to_epoch_seconds(timestamp)),
            dst_gap_timestamps,
            "timestamp_ntz",
        )
        == dst_gap_timestamps
    )


def test_envelope_parsing_requires_well_formed_json_object(apply):
    def parse_items(body):
        return parse_envelope_items(body, READING_ITEMS_SCHEMA)

    assert set(
        apply(
            parse_items,
            [
                None,
                *MALFORMED_BODIES,
                "{'items': []}",
                '{"items": []}}',
                '{"items": [NaN]}',
            ],
        )
    ) == {None}
    assert apply(parse_items, ["{}", '\n{"items": []}\n', '{"items": null}']) == [
        [],
        [],
        [],
    ]
    assert apply(parse_items, ['{"items": [3, {"dateTime": "t", "value": 0.5}]}']) == [
        [None, ("t", "0.5")]
    ]


def test_labels_require_exact_match(apply):
    labels = [
        "Dry",
        "Some puddles",
        "Lots puddles",
        "dry",
        "Dry ",
        "Lots of puddles",
        None,
    ]
    assert apply(encode_label, labels) == [0, 1, 2, None, None, None, None]
    assert apply(decode_label, [0, 1, 2, None], "int") == [*labels[:3], None]
    with pytest.raises(PySparkException, match="Class code 3 has no label"):
        apply(decode_label, [3], "int")


def test_amount_formatting_matches_python_float_rounding(apply):
    rng = random.Random(0)
    amounts = [
        0.25,
        0.35,
        0.05,
        1234.25,
        -0.04,
        *[rng.randrange(-500, 99_999) / 100 for _ in range(3000)],
    ]
    assert apply(millimetres, amounts, "double") == [
        f"{amount:.1f} mm" for amount in amounts
    ]
    assert apply(lambda amount: millimetres(amount, 2), [0.125, 2.675], "double") == [
        "0.12 mm",
        "2.67 mm",
    ]


def test_html_is_escaped(apply):
    text = '<a href="x">R&D\'s &amp;</a>'
    assert apply(escape_html, [text]) == [html.escape(text)]
