"""Tests for segmenting search queries into keywords."""

import re

import pytest

from tests.comparing import fetch_sql_rows
from tests.inputs import search
from tillhouse.functions.spans import longest_match, smart
from tillhouse.plans.search.keywords import (
    keyword_smart_segmentation,
    keyword_tokens,
    kiosk_search_keywords,
)
from tillhouse.plans.search.sql import KEYWORD_TOKENS

DICTIONARY = ["研究", "研究生", "生命", "起源", "红茶", "茶杯", "杯子", "米粉", "牛奶"]


def cut(segmenter, text):
    spans = [
        (i, i + len(word))
        for word in DICTIONARY
        for i in range(len(text))
        if text.startswith(word, i)
    ]
    return " ".join(segmenter(text, spans))


@pytest.mark.parametrize(
    ("text", "from_the_left", "best"),
    [
        ("研究生命起源", "研究生 命 起源", "研究 生命 起源"),
        ("红茶杯子", "红茶 杯子", "红茶 杯子"),
        ("红茶杯", "红茶 杯", "红 茶杯"),
        ("牛奶1.5升", "牛奶 1 5 升", "牛奶 1.5升"),
        ("两箱牛奶 250毫升", "两 箱 牛奶 250 毫 升", "两箱 牛奶 250毫升"),
        ("usb3.0,😀tea", "usb3 0 tea", "usb3.0 tea"),
        ("?! ", "", ""),
    ],
)
def test_smart_mode_resolves_ambiguity_and_merges_quantities(text, from_the_left, best):
    assert cut(longest_match, text) == from_the_left
    assert cut(smart, text) == best


@pytest.mark.parametrize("shop_name", ["sample", "odd_source"])
def test_smart_mode_preserves_all_token_characters(spark, request, shop_name):
    def concat_tokens(tokens):
        text_by_seq = {}
        for token in sorted(tokens, key=lambda token: token["token_no"]):
            text_by_seq[token["msg_seq"]] = text_by_seq.get(
                token["msg_seq"], ""
            ) + token["keyword"].replace(".", "")
        return text_by_seq

    source = request.getfixturevalue(shop_name)
    assert concat_tokens(
        keyword_smart_segmentation(spark, source).collect()
    ) == concat_tokens(fetch_sql_rows(KEYWORD_TOKENS, source))


def test_keyword_tokens_accepts_custom_segmenter(spark, shop):
    shop.send("topic_log", search("ＡBcde"))
    tokens_df = keyword_tokens(
        spark, shop.source, segmenter=lambda text, spans: re.findall("..?", text)
    )
    assert [row.keyword for row in tokens_df.orderBy("token_no").collect()] == [
        "ab",
        "cd",
        "e",
    ]


def test_kiosk_search_merges_numbers_of_any_length_with_configured_units(spark, shop):
    numeral = "一二三" * 10
    shop.add(
        unit_words=[("磅",), ("㎏",)],
        search_texts=[(1, f"{numeral}磅 2.5㎏ 3克"), (2, None)],
    )
    tokens_df = kiosk_search_keywords(spark, shop.source).orderBy("token_no")
    assert [row.keyword for row in tokens_df.collect()] == [
        f"{numeral}磅",
        "2.5㎏",
        "3",
        "克",
    ]
