"""Tests for parsing semi-structured messages. The malformed payloads here are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.inputs import MIDNIGHT_MS, change, event
from tillhouse.functions.clock import (
    format_partition_date,
    format_shop_time,
    time_field,
    window_columns,
)
from tillhouse.functions.json_text import extract_json_field
from tillhouse.functions.text import fold_width_and_case, lower_ascii, trim
from tillhouse.functions.values import epoch_ms, money, whole_number
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.events import validate_events
from tillhouse.sources.extracts import CANCELLATIONS


def topic(spark, *payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "msg_seq BIGINT, payload STRING"
    )


def collect_column(df, column):
    return [row[0] for row in df.orderBy("msg_seq").select(column).collect()]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            whole_number,
            {
                "7": 7,
                "-7": -7,
                "7.5": None,
                " 7": None,
                "7\n": None,
                "９": None,
                "9" * 19: None,
            },
        ),
        (
            epoch_ms,
            {"0": 0, "9" * 13: 10**13 - 1, "9" * 14: None, "-1": None, "": None},
        ),
        (
            money,
            {
                "1.005": Decimal("1.01"),
                "-2.675": Decimal("-2.68"),
                "1e2": 100,
                "1,5": None,
                "1e20": None,
            },
        ),
        (
            time_field,
            {
                "2025-03-01 00:00:00": MIDNIGHT_MS,
                str(MIDNIGHT_MS): MIDNIGHT_MS,
                "2025-02-30 00:00:00": None,
                "2025-03-01": None,
            },
        ),
        (trim, {"　 a b\t ": "a b", " a": " a"}),
        (lower_ascii, {"AbÉİ": "abÉİ"}),
        (fold_width_and_case, {"Ａｂ１，C": "ab1,c"}),
    ],
)
def test_strings_are_parsed_strictly_without_raising(spark, read, expected):
    assert collect_column(topic(spark, *expected, None), read("payload")) == [
        *expected.values(),
        None,
    ]


def test_date_boundary_uses_shop_time_zone(spark):
    timestamps_df = spark.createDataFrame([(MIDNIGHT_MS - 1,)], "ms BIGINT")
    window_cols = window_columns(F.col("ms") - 9_999, 10_000).values()
    assert tuple(
        timestamps_df.select(
            format_shop_time("ms"), format_partition_date("ms"), *window_cols
        ).first()
    ) == (
        "2025-02-28 23:59:59",
        "20250228",
        "2025-02-28 23:59:50",
        "2025-03-01 00:00:00",
        "2025-02-28",
    )


def test_payload_must_be_single_complete_json_object(spark):
    valid = event("phone", 0)
    malformed = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
        "null",
    ]
    malformed += [
        valid + suffix
        for suffix in ('],"x":[1', '],"complete":true} junk', ',{}],"x":[1', ",", "]")
    ]
    malformed += [valid[:-1] + ',"x":[1']
    payloads = [valid, f" {valid}\n", "{}", '{"common":{"mid":1},"ts":1.5}', *malformed]
    reasons = collect_column(validate_events(topic(spark, *payloads)), "reason")
    assert reasons == [
        None,
        None,
        "no_device",
        "no_time",
        *["not_object"] * len(malformed),
    ]


def test_type_mismatch_in_one_section_does_not_affect_other_fields(spark):
    payload = '{"page":[{"page_id":"x"}],"start":"no","displays":{"item":1},"common":{"mid":"m"},"ts":"5"}'
    row = validate_events(
        topic(spark, payload), "page_id", "is_start", "displays"
    ).first()
    assert (row.mid, row.ts, row.page_id, row.is_start, row.displays, row.reason) == (
        "m",
        5,
        None,
        False,
        None,
        None,
    )


def test_cdc_parsing_preserves_numeric_literals(spark):
    numbers = [
        "12.5",
        "12.50",
        "0.0",
        "0.0001",
        "1e2",
        "1.5E+3",
        "12345678901234.56",
        "-7",
        "9" * 25,
    ]
    template = change("sku_info", "c", 0, {"name": 'say "1.50"', "price": "NUMBER"})
    messages_df = topic(
        spark, *(template.replace('"NUMBER"', number) for number in numbers)
    )
    assert collect_column(parse_changes(messages_df), "image") == [
        {"name": 'say "1.50"', "price": number} for number in numbers
    ]
    assert collect_column(
        messages_df, extract_json_field(F.col("payload"), "after")
    ) == [f'{{"name":"say \\"1.50\\"","price":{number}}}' for number in numbers]


def test_log_parsing_preserves_numeric_literals(spark):
    messages_df = topic(
        spark,
        '{"common":{"mid":1e2,"vc":"v1.0"},"ts":1}',
        '{"common":{"mid":7,"vc":2.10},"ts":1}',
        '{"common":{"mid":7},"displays":[{"item":1.50}],"ts":1}',
    )
    first_item = F.get_json_object(F.col("displays")[0], "$.item")
    parsed = collect_column(
        validate_events(messages_df, "vc", "displays"),
        F.array("mid", "vc", first_item, "reason"),
    )
    assert parsed == [
        ["1e2", "v1.0", None, None],
        ["7", "2.10", None, None],
        ["7", None, "1.50", None],
    ]


def test_row_image_falls_back_to_before_when_after_has_no_fields(spark):
    after_images = [{"id": 2}, {"other": None}, {}, None, "text"]
    changes_df = parse_changes(
        topic(
            spark,
            *(change("cart_info", "u", 0, after, {"id": 1}) for after in after_images),
        )
    )
    assert collect_column(changes_df, "image.id") == ["2", None, "1", "1", "1"]


def test_text_prefilter_handles_json_escapes_and_whitespace(spark):
    payload = change(
        "order_info", "u", 0, {"id": 1, "order_status": "1003"}, {"order_status": 1001}
    )
    variants = [
        payload,
        payload.replace(":", " : "),
        payload.replace('"1003"', "1003"),
        payload.replace('"u"', '"\\u0075"'),
        payload.replace("order_info", "order\\u005finfo"),
        payload.replace('"1003"', '"100\\u0033"'),
    ]
    assert CANCELLATIONS.every(topic(spark, *variants)).count() == len(variants)
