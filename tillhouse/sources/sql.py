"""DuckDB SQL fragments that decode the raw inputs, shared by the reference queries used to test the jobs.

The queries favor readability over performance and share no logic with the Spark code.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r \x{a0}\x{3000}"


def text(json: str, path: str) -> str:
    return f"json_extract_string({json}, '$.{path}')"


def field(name: str) -> str:
    return text("image", name)


def fields(*names: str) -> str:
    return ", ".join(f"{field(name)} AS {name}" for name in names)


def member(json: str, name: str, json_type: str = "OBJECT") -> str:
    return f"CASE WHEN json_type({json}, '$.{name}') = '{json_type}' THEN json_extract({json}, '$.{name}') END"


def _cast_if_matches(value: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {sql_type}) END"


def parse_integer(value: str, sql_type: str = "BIGINT") -> str:
    return _cast_if_matches(value, "-?[0-9]+", sql_type)


def epoch_ms(value: str) -> str:
    return _cast_if_matches(value, "[0-9]{1,13}", "BIGINT")


def parse_money(value: str) -> str:
    return _cast_if_matches(
        value, "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?", "DECIMAL(16, 2)"
    )


def amount_fields(*names: str) -> str:
    return ", ".join(f"{parse_money(field(name))} AS {name}" for name in names)


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(26, 2)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def local_to_epoch_ms(timestamp: str) -> str:
    return f"epoch_ms(date_trunc('millisecond', {timestamp} - INTERVAL 8 HOUR))"


def time_field(name: str) -> str:
    local_time = _cast_if_matches(
        field(name), r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"
    )
    return f"coalesce({epoch_ms(field(name))}, {local_to_epoch_ms(local_time)})"


def format_local_time(ms: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    return f"strftime(make_timestamp(({ms}) * 1000) + INTERVAL 8 HOUR, '{time_format}')"


def format_local_date(ms: str) -> str:
    return format_local_time(ms, "%Y-%m-%d")


def partition_date(ms: str) -> str:
    return format_local_time(ms, "%Y%m%d")


def window(ms: str, seconds: int) -> str:
    start = f"{ms} // {seconds * 1000} * {seconds * 1000}"
    end = f"{start} + {seconds * 1000}"
    return f"{format_local_time(start)} AS stt, {format_local_time(end)} AS edt, {format_local_date(start)} AS cur_date"


def trim(value: str) -> str:
    return f"regexp_replace({value}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lower(value: str) -> str:
    return f"translate({value}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def latest(*keys: str) -> str:
    """Build a QUALIFY clause that keeps the latest change for each non-null key."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY ts_ms DESC, msg_seq DESC)"
    return f"QUALIFY {keys_not_null} AND {rank} = 1"


def lookup_cell(
    table: str, row_key: str, qualifier: str, store: str = "dim_store"
) -> str:
    where = (
        f"dim_table = '{table}' AND row_key = {row_key} AND qualifier = '{qualifier}'"
    )
    return f"(SELECT any_value(cell_text) FROM {store} WHERE {where})"


def row_exists(table: str, row_key: str) -> str:
    return (
        f"EXISTS (FROM dim_store WHERE dim_table = '{table}' AND row_key = {row_key})"
    )


def parse_json_objects(topic: str) -> str:
    return f"""
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed FROM {topic})
        WHERE payload IS NOT NULL"""


def select_changes(where: str = "true", topic: str = "topic_db") -> str:
    return f"""(
        FROM (
            SELECT msg_seq, append_ms, payload, {text("body", "op")} AS op,
                {text("body", "source.db")} AS source_db, {text("body", "source.table")} AS source_table,
                {epoch_ms(text("body", "ts_ms"))} AS ts_ms, {epoch_ms(text("body", "source.ts_ms"))} AS commit_ms,
                {member("body", "before")} AS old_row, {member("body", "after")} AS new_row,
                CASE WHEN len(json_keys(new_row)) > 0 THEN new_row ELSE old_row END AS image
            FROM ({parse_json_objects(topic)}))
        WHERE op IN ('c', 'u', 'd', 'r') AND source_table != '' AND ts_ms IS NOT NULL AND ({where}))"""


def select_table_changes(table: str, where: str = "true") -> str:
    return select_changes(f"source_table = '{table}' AND {where}")


MESSAGES = f"""(
    SELECT msg_seq, 'change' AS shape, source_db, source_table, ts_ms, commit_ms, image, old_row, new_row,
        CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END AS change_type
    FROM {select_changes()}
    UNION ALL BY NAME
    FROM (
        SELECT msg_seq, 'flat' AS shape, {text("body", "table")} AS source_table,
            {text("body", "type")} AS change_type,
            {_cast_if_matches(text("body", "ts"), "[0-9]{1,10}", "BIGINT")} * 1000 AS ts_ms,
            {member("body", "data")} AS image, {member("body", "old")} AS old_row
        FROM ({parse_json_objects("topic_db")}) ANTI JOIN {select_changes()} USING (msg_seq))
    WHERE source_table != '' AND change_type != '' AND ts_ms IS NOT NULL AND image IS NOT NULL)"""

LOG = f"""(
    SELECT msg_seq, append_ms, device_key, payload, body, {epoch_ms(text("body", "ts"))} AS ts,
        {", ".join(f"{text('body', f'common.{name}')} AS {name}" for name in ("mid", "uid", "vc", "ch", "ar"))},
        {text("body", "common.is_new")} AS claims_new,
        {text("body", "page.page_id")} AS page_id, {text("body", "page.last_page_id")} AS last_page_id,
        {text("body", "page.item")} AS item, {text("body", "page.item_type")} AS item_type,
        {parse_integer(text("body", "page.during_time"))} AS during_time,
        {text("body", "start.entry")} AS entry, {text("body", "start.open_ad_id")} AS open_ad_id,
        {parse_integer(text("body", "start.loading_time"))} AS loading_time,
        {text("body", "err.error_code")} AS error_code, {text("body", "err.msg")} AS error_msg,
        {member("body", "start")} IS NOT NULL AS is_start, {member("body", "err")} IS NOT NULL AS has_error,
        CASE WHEN body IS NULL THEN 'not_object' WHEN coalesce(mid, '') = '' THEN 'no_device'
            WHEN ts IS NULL THEN 'no_time' END AS reason
    FROM ({parse_json_objects("topic_log")}))"""

EVENTS = f"""(
    SELECT *, CASE WHEN claims_new = '1' AND NOT coalesce(
            first_value(claims_new) OVER device = '1' AND first_value(cur_date) OVER device = cur_date, false)
        THEN '0' ELSE claims_new END AS is_new
    FROM (SELECT *, {format_local_date("ts")} AS cur_date FROM {LOG} WHERE reason IS NULL)
    WINDOW device AS (PARTITION BY mid ORDER BY ts, msg_seq))"""

PAGE_VIEWS = f"(FROM {EVENTS} WHERE NOT is_start)"

SEARCHES = f"(FROM {PAGE_VIEWS} WHERE last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL)"

LOGINS = f"(FROM {PAGE_VIEWS} WHERE uid != '' AND (last_page_id IS NULL OR last_page_id IN ('', 'login')))"


def select_word_list(suffix: str, separators: str) -> str:
    return f"""
        SELECT DISTINCT {trim("piece")} AS word
        FROM (SELECT unnest(regexp_split_to_array(object_text, '[{separators}]')) AS piece
              FROM word_files WHERE ends_with(object_name, '{suffix}'))
        WHERE word != ''"""


SENSITIVE_WORDS = select_word_list(".txt", r",\r\n")
