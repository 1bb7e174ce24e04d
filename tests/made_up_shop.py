"""Generate random test inputs with a high rate of edge cases. All data, including corrupted messages, is synthetic.

Ids have low cardinality so that keys repeat and joins find matches. Timestamps fall on and next to the time
boundaries that the jobs use.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from decimal import Decimal

from tests.inputs import DAY, HOUR, MIDNIGHT_MS, MINUTE, SECOND, to_json

_TIME_OFFSETS_MS = [
    0,
    2 * SECOND,
    3 * SECOND,
    5 * SECOND,
    10 * SECOND,
    MINUTE,
    5 * MINUTE,
    30 * MINUTE,
    1805 * SECOND,
    HOUR,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    "{}",
    "heartbeat",
    '{"ts":1',
    '{"a":1} {"a":2}',
]
_TEXTS = [
    "",
    " ",
    None,
    "红茶",
    "红茶杯子ＡＢｃ",
    "aaa BAD\n坏人坏",
    "😀a.c茶杯",
    "İ Éa*b　",
    " 红茶　",
    "abc 12升",
]
_AMOUNTS = [0, 12.5, 99.99, "7.005", -3.25, None, "n/a", "", 100, 1e-2]
_TIMESTAMP_VALUES = [
    "2025-03-09 02:30:00",
    "2025-02-30 00:00:00",
    "2025-03-01",
    MIDNIGHT_MS - 1,
    str(MIDNIGHT_MS),
    None,
    "soon",
]
_CODES = ["1101", "1102", "1201", "1202", "1203", "1204", 1201, "9999", None]
_CATEGORIES = ["1", "2", "3", "4", "5", " 1", "", None]


class _DataGenerator(random.Random):
    def time(self, days: tuple[int, ...] = (0, 0, 0, 1)) -> int:
        return (
            MIDNIGHT_MS
            + self.choice(days) * DAY
            + self.choice(_TIME_OFFSETS_MS)
            + self.choice([-1, 0, 0, 0, 1])
        )

    def id(self, max_id: int) -> int | str | None:
        value = self.randint(1, max_id)
        return self.choices([value, str(value), None, "", "x"], [30, 10, 2, 1, 1])[0]

    def spoil(self, record: dict, rate: float = 0.03) -> dict:
        """Randomly drop some fields and replace others with null or wrongly typed values."""
        invalid_values = [None, "?", [1], {"a": 1}, True]
        retained_fields = {
            name: value for name, value in record.items() if self.random() > rate
        }
        return {
            name: value if self.random() > rate else self.choice(invalid_values)
            for name, value in retained_fields.items()
        }

    def topic(
        self, messages: list[dict], keyed: bool = False, broken: bool = True
    ) -> list[tuple]:
        payloads = []
        for message in messages:
            payload = self.choices([to_json(message), json.dumps(message)], [9, 1])[0]
            if self.random() < 0.03:
                payload = payload.replace("_", "\\u005f").replace(
                    "keyword", "\\u006beyword"
                )
            payloads += [payload] * self.choices([1, 2, 4], [20, 3, 1])[0]
            if self.random() < 0.05:
                payloads.append(self.choice(payloads))
            if broken and self.random() < 0.05:
                payloads.append(
                    self.choice(
                        [
                            *_MALFORMED_PAYLOADS,
                            payload[:-1],
                            payload + "x",
                            f"[{payload}]",
                        ]
                    )
                )
        rows = []
        seq = 0
        arrival_ms = MIDNIGHT_MS - 10 * MINUTE
        for payload in payloads:
            seq += self.choice([1, 1, 7, 10**9])
            arrival_ms += self.choice(
                [0, 0, 0, 1, 499, 500, 1_000, 4_999, 5_000, 9_999, 10_000][
                    : self.choice([7, 11])
                ]
            )
            rows.append(
                (
                    seq,
                    arrival_ms,
                    *([self.choice(["key", None])] if keyed else []),
                    payload,
                )
            )
        return rows

    def event(self) -> dict:
        common = {
            "mid": self.choice(
                [
                    "hot",
                    "hot",
                    "hot",
                    "",
                    7,
                    "7",
                    "😀",
                    "￿",
                    *(f"m{n}" for n in range(14)),
                ]
            ),
            "uid": self.choice([None, None, "", self.id(6), self.id(6), self.id(300)]),
            "is_new": self.choice(["1", "1", 1, "0", "2", None]),
            "vc": self.choice(["v1", "v2"]),
            "ch": self.choice(["web", "Web", "", None]),
            "ar": self.choice([1, "1", "2"]),
        }
        event = {"common": self.spoil(common), "ts": self.time((0, 0, 0, 0, 1, 8, 17))}
        if self.random() < 0.15:
            start = {
                "entry": "icon",
                "loading_time": self.choice([5, "70", -1, 2.5]),
                "open_ad_id": self.id(3),
            }
            event["start"] = self.choice([self.spoil(start), {}])
        if self.random() < 0.25:
            page = {
                "page_id": "list",
                "last_page_id": "search",
                "item_type": "keyword",
                "item": self.choice(_TEXTS),
            }
        else:
            page = {
                "page_id": self.choice(
                    ["home", "home", "good_detail", "good_detail", "cart", ""]
                ),
                "last_page_id": self.choice(
                    [None, "", "login", "home", "home", "cart", "cart"]
                ),
                "item": self.id(2),
                "during_time": self.choice(
                    [0, 1_500, "40", -7, "long", self.randint(1, 9_000)]
                ),
            }
        event["page"] = self.spoil(page)
        if self.random() < 0.2:
            event["err"] = self.choice(
                [{}, {"error_code": self.choice([9, 10, None]), "msg": "line\nbreak"}]
            )
        for array_field in ("displays", "actions"):
            if self.random() < 0.3:
                event[array_field] = [self.element() for _ in range(self.randint(0, 3))]
        return self.spoil(event)

    def element(self) -> object:
        item = {
            "item": self.id(2),
            "item_type": "sku_id",
            "pos_id": self.id(2),
            "action_id": "add",
            "ts": self.time(),
        }
        return self.choices([self.spoil(item), None, 5, [], "text"], [20, 1, 1, 1, 1])[
            0
        ]

    def row(self, table: str) -> dict:
        choice = self.choice
        foreign_keys = {
            "user_id": self.id(6),
            "sku_id": self.id(3),
            "order_id": self.id(20),
        }
        timestamps = {
            name: choice(_TIMESTAMP_VALUES)
            for name in ("create_time", "operate_time", "callback_time")
        }
        fields = {
            "order_info": lambda: {
                "id": self.id(choice([20, 20, 60])),
                "user_id": self.id(6),
                "province_id": self.id(3),
                "order_status": choice(
                    [
                        "1001",
                        "1001",
                        "1002",
                        "1003",
                        1003,
                        "1004",
                        "1005",
                        "1006",
                        "1006",
                    ]
                ),
                "total_amount": choice(_AMOUNTS),
                "trade_body": choice(_TEXTS),
                "op": "of the row",
            },
            "order_detail": lambda: {
                **foreign_keys,
                "id": self.id(choice([2, 50, 50])),
                "sku_name": choice(_TEXTS),
                "sku_num": choice([1, 2, "3", 2**31, "many"]),
                "order_price": choice(_AMOUNTS),
                **{
                    f"split_{kind}_amount": choice(_AMOUNTS)
                    for kind in ("total", "activity", "coupon")
                },
            },
            "order_detail_activity": lambda: {
                "order_detail_id": self.id(50),
                "activity_id": self.id(3),
                "activity_rule_id": self.id(3),
            },
            "order_detail_coupon": lambda: {
                "order_detail_id": self.id(50),
                "coupon_id": self.id(3),
            },
            "payment_info": lambda: {
                **foreign_keys,
                "payment_type": choice(_CODES),
                "payment_status": choice(["1601", "1602"]),
            },
            "order_refund_info": lambda: {
                **foreign_keys,
                "refund_type": choice(_CODES),
                "refund_reason_type": choice(_CODES),
                "refund_reason_txt": choice(_TEXTS),
                "refund_num": choice([1, "2", None]),
                "refund_amount": choice(_AMOUNTS),
                "refund_status": choice(["0705", "0705", "0705", 705]),
            },
            "refund_payment": lambda: {
                **foreign_keys,
                "payment_type": choice(_CODES),
                "total_amount": choice(_AMOUNTS),
                "refund_status": choice(["1602", "1602", "1601"]),
            },
            "cart_info": lambda: {
                **foreign_keys,
                "sku_num": choice([1, 2, "2", 10, None]),
                "sku_name": choice(_TEXTS),
                "is_ordered": choice([0, 0, 1, None]),
            },
            "comment_info": lambda: {
                **foreign_keys,
                "spu_id": 1,
                "appraise": choice(_CODES),
                "comment_txt": choice(_TEXTS),
            },
            "user_info": lambda: {
                "id": self.id(6),
                "nick_name": choice(["a", "", None]),
                "user_level": choice([1, 1, 2]),
            },
            "sku_info": lambda: {
                "id": self.id(6),
                "sku_name": choice(_TEXTS),
                "price": choice(_AMOUNTS),
                **{name: self.id(2) for name in ("spu_id", "tm_id", "category3_id")},
            },
            "base_dic": lambda: {
                "dic_code": choice(_CODES),
                "dic_name": choice(_TEXTS),
            },
            "coupon_info": lambda: {"id": self.id(4), "coupon_name": choice(_TEXTS)},
            "favor_info": lambda: foreign_keys,
        }[table]()
        return self.spoil({"id": self.id(20), **timestamps, **fields}, 0.02)

    def change(self, table: str, last_row_by_table: dict[str, dict]) -> dict:
        snapshot_weight = 8 if "refund" in table else 3 if table == "order_info" else 1
        op = self.choices("cudr", [6, 6, 1, snapshot_weight])[0]
        after, before = self.row(table), None
        if op in "ud":
            before = self.choices(
                [last_row_by_table.get(table), self.row(table), None, {}], [4, 8, 1, 1]
            )[0]
            after["id"] = (before or after).get("id")
        if op == "d":
            after = self.choice([None, {}])
        last_row_by_table[table] = after
        capture_ms = self.time()
        source = {
            "db": self.choices(["shop", "shop_trial"], [15, 1])[0],
            "table": table,
            "ts_ms": self.choices(
                [capture_ms // SECOND * SECOND, self.time(), 0, None], [12, 4, 1, 1]
            )[0],
        }
        return self.spoil(
            {
                "before": before,
                "after": after,
                "source": source,
                "op": op,
                "ts_ms": capture_ms,
            },
            0.01,
        )

    def flat_message(self) -> dict:
        change_type = self.choice(["insert", "update", "delete", "other"])
        old = self.choice([{}, {"sku_id": 1, "a": None}, None])
        message = {
            "table": "favor_info",
            "type": change_type,
            "ts": self.time() // SECOND,
            "old": old,
        }
        return self.spoil(
            {**message, "data": self.choice([self.row("favor_info")] * 5 + [{}])}
        )

    def coupon_claims(self) -> list[tuple]:
        """Generate a topic of coupon claims in both envelope and flat CDC formats. Most claims appear several times."""
        messages = []
        for _ in range(80):
            ts_ms = self.time()
            timestamps = {
                name: self.choice([self.time(), "2025-03-01 23:59:59", "soon", None])
                for name in _COUPON_TIME_FIELDS
            }
            row = {
                "id": self.id(30),
                "coupon_id": self.id(3),
                "user_id": self.id(6),
                **timestamps,
            }
            op, change_type = self.choice(
                [("c", "insert"), ("u", "update"), ("u", "update"), ("d", "delete")]
            )
            envelope = {
                "after": row,
                "source": {"db": "shop", "table": "coupon_use"},
                "op": op,
                "ts_ms": ts_ms,
            }
            flat_message = {
                "table": "coupon_use",
                "type": change_type,
                "ts": ts_ms // SECOND,
                "data": row,
            }
            messages.append(self.choice([envelope, flat_message]))
        return self.topic(messages)

    def rules(self) -> list[dict]:
        def make_dim_rule(
            source: str, sink: str, columns: str | None, row_key: str = "id"
        ) -> tuple[str, dict]:
            rule = {
                "source_table": source,
                "sink_table": sink,
                "sink_columns": columns,
                "sink_row_key": row_key,
            }
            return "table_process_dim", {**rule, "sink_family": "info"}

        def make_fact_rule(
            source: str, change_type: str, sink: str, columns: str | None
        ) -> tuple[str, dict]:
            rule = {
                "source_table": source,
                "source_type": change_type,
                "sink_table": sink,
                "sink_columns": columns,
            }
            return "table_process_dwd", rule

        start_ms = MIDNIGHT_MS - DAY
        rule_changes = [
            (
                "r",
                start_ms,
                make_dim_rule(
                    "sku_info",
                    "dim_sku_info",
                    "id,sku_name,price,spu_id,tm_id,category3_id,id",
                ),
            ),
            (
                "r",
                start_ms,
                make_dim_rule(
                    "base_dic", "dim_base_dic", "dic_name, dic_code", "dic_code"
                ),
            ),
            (
                "r",
                start_ms,
                make_dim_rule("coupon_info", "dim_coupon_info", "id,coupon_name"),
            ),
            (
                "c",
                self.time(),
                make_dim_rule("user_info", "dim_user_info", "nick_name,missing"),
            ),
            (
                "u",
                self.time(),
                make_dim_rule("user_info", "dim_people", "id,user_level", "nick_name"),
            ),
            (
                "u",
                self.time((0,)),
                make_dim_rule("coupon_info", "dim_coupon_info", "coupon_name"),
            ),
            (
                "d",
                self.time((0,)),
                make_dim_rule("base_dic", "dim_base_dic", "dic_name"),
            ),
            (
                "c",
                self.time((1,)),
                make_dim_rule("base_dic", "dim_base_dic", "dic_name", "dic_code"),
            ),
            (
                "d",
                self.time((2,)),
                make_dim_rule("activity_info", "dim_activity_info", None),
            ),
            ("d", self.time(), make_dim_rule("sku_info", "", "id")),
            (
                "r",
                start_ms,
                make_fact_rule(
                    "favor_info",
                    "insert",
                    "dwd_favor_add",
                    "id,sku_id, user_id,ts,id,missing",
                ),
            ),
            ("r", start_ms, make_fact_rule("user_info", "delete", "007", None)),
            (
                "c",
                self.time((0,)),
                make_fact_rule(
                    "favor_info", "update", "dwd favor/edit", "id,create_time"
                ),
            ),
            (
                "d",
                self.time((1,)),
                make_fact_rule("favor_info", "update", "dwd favor/edit", "id"),
            ),
            ("u", self.time((1,)), make_fact_rule("favor_info", "insert", "", "id")),
        ]
        return [
            {
                "before" if op == "d" else "after": rule,
                "source": {"table": table},
                "op": op,
                "ts_ms": ts_ms,
            }
            for op, ts_ms, (table, rule) in rule_changes
        ]

    def moment(self) -> dt.datetime | None:
        hour, minute = self.choice(
            [(0, 29), (0, 30), (2, 30), (11, 59), (12, 0), (22, 0), (23, 59)]
        )
        timestamp = dt.datetime(
            2025, 3, self.choice([8, 9]), hour, minute, 59, self.choice([0, 999_999])
        )
        return self.choices([timestamp, None], [12, 1])[0]

    def size(self, low: int, high: int) -> Decimal | None:
        value = self.choice(
            [low - 0.1, low, low + 20.5, low + 21, high, high + 0.1, None]
        )
        return None if value is None else Decimal(f"{value:.1f}")

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 4)


_COUPON_TIME_FIELDS = ("get_time", "used_time")
_TABLE_WEIGHTS = {
    "order_info": 16,
    "order_detail": 14,
    "order_detail_activity": 4,
    "order_detail_coupon": 4,
    "payment_info": 8,
    "order_refund_info": 6,
    "refund_payment": 4,
    "cart_info": 8,
    "comment_info": 6,
    "user_info": 6,
    "sku_info": 3,
    "base_dic": 2,
    "coupon_info": 2,
    "favor_info": 2,
}
_DIMENSION_ROWS = {
    "dim_base_dic": {
        "1101": {"dic_name": "card"},
        "1102": {"dic_code": "1102"},
        **{code: {"dic_name": f"rating {code}"} for code in ("1201", "1202", "1203")},
    },
    "dim_base_province": {"1": {"name": "North"}, "2": {"id": "2"}},
    "dim_sku_info": {
        "1": {
            "sku_name": "tea",
            "price": "9.995",
            "spu_id": "1",
            "tm_id": "1",
            "category3_id": "1",
        },
        "2": {"price": "free", "spu_id": "2", "tm_id": "2", "category3_id": "2"},
    },
    "dim_spu_info": {"1": {"spu_name": "teas"}},
    "dim_base_trademark": {"1": {"tm_name": "Leaf"}},
    "dim_base_category3": {
        "1": {"name": "black", "category2_id": "1"},
        "2": {"category2_id": "9"},
    },
    "dim_base_category2": {"1": {"name": "tea", "category1_id": "1"}},
    "dim_base_category1": {"1": {"name": "drinks"}},
    "dim_activity_info": {"1": {"activity_name": "spring"}},
    "dim_coupon_info": {"1": {"coupon_name": "welcome"}, "9": {"id": "9"}},
}
_WORD_FILES = [
    ("a.txt", "aa,BAD\r\n　坏人 ,人坏,,a.c\n红茶\nbad\n😀A"),
    ("b.txt", "aa\rb \néa"),
    ("empty.txt", ""),
    ("C.TXT", "abc"),
    ("goods.dic", "红茶\r\n茶杯 \n杯子\n红茶\n12升\n\n"),
    (
        "keyword_tags.csv",
        "tea,drinks\r\ntea,cosy\ntea,drinks\ncup,kitchen,extra\n,none\nCup,loud\n茶,drinks\n",
    ),
]


def _append_messages(topic_rows: list[tuple], new_rows: list[tuple]) -> list[tuple]:
    last_seq, last_arrival_ms, _ = topic_rows[-1]
    return topic_rows + [
        (last_seq + seq, last_arrival_ms, payload) for seq, _, payload in new_rows
    ]


def generate_inputs(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every input, keyed by input name."""
    gen = _DataGenerator(seed)
    choice = gen.choice
    last_row_by_table: dict[str, dict] = {}
    tables = gen.choices(list(_TABLE_WEIGHTS), list(_TABLE_WEIGHTS.values()), k=1_500)
    cdc_messages = [
        (
            gen.change(table, last_row_by_table)
            if gen.random() > 0.04
            else gen.flat_message()
        )
        for table in tables
    ]

    def random_user_id() -> int | None:
        return choice(
            [1, 1, None, gen.randint(1, 70), gen.randint(1, 70), gen.randint(1, 70)]
        )

    birthdays = [
        (1919, 12, 31),
        (1920, 1, 1),
        (2000, 2, 29),
        (1990, 12, 22),
        (1990, 6, 1),
        (2016, 1, 1),
        (1, 1, 1),
    ]
    return {
        "topic_log": gen.topic([gen.event() for _ in range(900)], keyed=True),
        "topic_db": _append_messages(
            gen.topic(cdc_messages), _DataGenerator(seed).coupon_claims()
        ),
        "config_changes": gen.topic(gen.rules(), broken=False),
        "dim_store": [
            (table, key, qualifier, value)
            for table, rows in _DIMENSION_ROWS.items()
            for key, cells in rows.items()
            for qualifier, value in cells.items()
        ],
        "word_files": _WORD_FILES,
        "ods_user_behavior_log": gen.repeated(
            [
                (
                    random_user_id(),
                    gen.moment(),
                    choice(
                        [
                            "view",
                            "view",
                            " VIEW　",
                            "Share",
                            "live",
                            "comment",
                            "É",
                            " ",
                            None,
                        ]
                    ),
                    choice([1, None]),
                    choice(_CATEGORIES),
                    choice(["1", "2", "", None]),
                    choice([None, "", " ,", "Tea,cup tea", "茶　É x"]),
                    choice(["iOS", "", None]),
                    choice(["1", ""]),
                )
                for _ in range(700)
            ]
        ),
        "ods_user_profile": [
            (
                user_id,
                choice(
                    [
                        None,
                        None,
                        None,
                        1919,
                        1920,
                        1975,
                        1976,
                        1985,
                        1990,
                        1995,
                        2000,
                        2007,
                        2008,
                        2015,
                        2016,
                    ]
                ),
                choice(["F", " m\t", "female", "", None]),
                gen.size(100, 250),
                gen.size(30, 200),
                choice([None, *(dt.date(*birthday) for birthday in birthdays)]),
            )
            for user_id in [-5, *range(1, 60), *range(80, 85)]
        ],
        "ods_order_info": gen.repeated(
            [
                (
                    gen.randint(1, 30),
                    random_user_id(),
                    choice([1, 2**60, None]),
                    choice([*_CATEGORIES, 'a "b"\n']),
                    choice([gen.moment(), dt.datetime(1960, 1, 1, 0, 0, 0, 500)]),
                    choice(
                        [
                            None,
                            *map(
                                Decimal,
                                [
                                    "0",
                                    "-1",
                                    "5.10",
                                    "99999999999999.99",
                                    gen.randint(1, 40),
                                ],
                            ),
                        ]
                    ),
                )
                for _ in range(150)
            ]
        ),
        "ods_device_sync": gen.repeated(
            [
                (
                    gen.randint(1, 40),
                    "scale",
                    gen.moment(),
                    gen.size(100, 250),
                    gen.size(30, 200),
                )
                for _ in range(90)
            ]
        ),
        "category_weight": [
            ("1", 0.1, 0.1, 0.0, None, 0.1, 0.0, "female"),
            ("2", 0.0, 0.2, 0.3, math.nan, math.inf, 0.3, "male"),
            ("3", -0.5, -0.1, -1.0, -1.0, -0.2, -math.inf, "family"),
            ("4", 0.0, 0.0, 0.0, 0.0, 0.0, 0.7, "Female"),
        ],
        "time_slot_config": [
            ("night", "22:00", "00:29"),
            ("early", "00:29", "11:59"),
            ("noon", "12:00", "12:00"),
        ],
        "constellation": [
            ("goat", 12, 22, 1, 19),
            ("fish", 2, 28, 3, 1),
            ("bull", 12, 1, 12, 22),
        ],
    }
