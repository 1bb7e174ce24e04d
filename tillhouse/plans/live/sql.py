"""DuckDB reference queries for the expected output of the live jobs after a single run with no late data."""

from tillhouse.plans.comments.sql import COMMENT_ORDER_FACT
from tillhouse.plans.search.sql import DWS_TRAFFIC_KEYWORD_WINDOW, KEYWORD_TOKENS
from tillhouse.plans.trade.sql import (
    DWS_TRADE_CART_ADD_UU_WINDOW,
    LINE_INSERTS,
    sku_windows_sql,
)
from tillhouse.plans.traffic.sql import DWS_TRAFFIC_HOME_DETAIL_WINDOW
from tillhouse.sources.sql import (
    epoch_ms,
    latest,
    parse_json_objects,
    format_local_time,
    text,
)


def _closed_windows_sql(
    windows_query: str, time_column: str, input_relation: str, wait_ms: int
) -> str:
    return f"FROM ({windows_query}) WHERE edt <= (SELECT {format_local_time(f'max({time_column}) - {wait_ms}')} FROM {input_relation})"


def _exclude_future_messages(query: str, topic: str, time_field: str) -> str:
    """Wrap `query` to exclude messages whose `time_field` is more than one minute after their arrival time."""
    return f"""
        WITH {topic} AS (
            SELECT * EXCLUDE (parsed, body) FROM ({parse_json_objects(f"main.{topic}")})
            WHERE NOT coalesce({epoch_ms(text("body", time_field))} > append_ms + 60000, false))
        FROM ({query})"""


_LINE_BURSTS = f"""(
    SELECT *, count(*) FILTER (pause > 10000) OVER (PARTITION BY id ORDER BY commit_ms) AS burst
    FROM (
        SELECT *, commit_ms - lag(commit_ms) OVER (PARTITION BY id ORDER BY commit_ms) AS pause
        FROM {LINE_INSERTS} WHERE id IS NOT NULL AND commit_ms IS NOT NULL))"""

_DEDUPLICATED_LINES = f"""
    SELECT * REPLACE (last_ms AS ts_ms), sku_num * order_price AS split_original_amount
    FROM (
        SELECT *, max(commit_ms) OVER (PARTITION BY id, burst) AS last_ms
        FROM {_LINE_BURSTS} {latest("id", "burst")})"""

LIVE_KEYWORD_WINDOW = _closed_windows_sql(
    DWS_TRAFFIC_KEYWORD_WINDOW,
    "append_ms",
    f"topic_log SEMI JOIN ({KEYWORD_TOKENS}) USING (msg_seq)",
    3_000,
)

LIVE_SKU_ORDER_WINDOW = _exclude_future_messages(
    _closed_windows_sql(
        sku_windows_sql(_DEDUPLICATED_LINES), "commit_ms", _LINE_BURSTS, 13_000
    ),
    "topic_db",
    "source.ts_ms",
)

LIVE_COMMENT_ORDER_FACT = _exclude_future_messages(
    COMMENT_ORDER_FACT, "topic_db", "ts_ms"
)

LIVE_HOME_DETAIL_WINDOW = _exclude_future_messages(
    DWS_TRAFFIC_HOME_DETAIL_WINDOW, "topic_log", "ts"
)

LIVE_CART_USER_WINDOW = _exclude_future_messages(
    DWS_TRADE_CART_ADD_UU_WINDOW, "topic_db", "source.ts_ms"
)
