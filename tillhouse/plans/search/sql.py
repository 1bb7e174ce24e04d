"""DuckDB reference queries that compute the expected output of the search jobs from the raw inputs."""

from tillhouse.sources.sql import (
    SEARCHES,
    SENSITIVE_WORDS,
    select_word_list,
    lower,
    format_local_date,
    trim,
    window,
)


def _char_range_sql(first_codepoint: int, last_codepoint: int) -> str:
    return f"array_to_string(list_transform(range({first_codepoint}, {last_codepoint + 1}), lambda code: chr(code::INT)), '')"


_DICTIONARY = select_word_list(".dic", r"\r\n")
_NORMALIZED_ITEM = lower(
    f"translate(item, {_char_range_sql(0xFF01, 0xFF5E)}, {_char_range_sql(0x21, 0x7E)})"
)
_HAN = r"\x{4e00}-\x{9fff}"

_KEYWORDS = f"""(
    WITH RECURSIVE searches AS MATERIALIZED (SELECT msg_seq, append_ms, mid, {_NORMALIZED_ITEM} AS folded FROM {SEARCHES}),
    dictionary AS MATERIALIZED (FROM ({_DICTIONARY}) WHERE regexp_full_match(word, '[{_HAN}]+')),
    cut AS (
        SELECT DISTINCT folded, -1 AS token_no, '' AS keyword, folded AS rest FROM searches
        UNION ALL
        SELECT folded, token_no + 1, token, substring(ahead, length(token) + 1)
        FROM (
            SELECT *, coalesce(
                (SELECT max(word) FROM dictionary WHERE starts_with(ahead, word)),
                regexp_extract(ahead, '^([a-z0-9]+|.)')) AS token
            FROM (SELECT *, regexp_replace(rest, '^[^a-z0-9{_HAN}]+', '') AS ahead FROM cut)
            WHERE ahead != ''))
    SELECT msg_seq, token_no, keyword, append_ms, mid FROM searches JOIN cut USING (folded) WHERE token_no >= 0)"""

KEYWORD_TOKENS = f"SELECT msg_seq, token_no, keyword FROM {_KEYWORDS}"

DWS_TRAFFIC_KEYWORD_WINDOW = f"""
    SELECT {window("append_ms", 10)}, keyword, count(*) AS keyword_count FROM {_KEYWORDS} GROUP BY ALL"""

KEYWORD_DAILY_TOP = f"""
    SELECT cur_date, (row_number() OVER (PARTITION BY cur_date ORDER BY keyword_count DESC, keyword))::INT AS rank_no,
        keyword, keyword_count, device_count
    FROM (
        SELECT {format_local_date("append_ms")} AS cur_date, keyword, count(*) AS keyword_count,
            count(DISTINCT mid) AS device_count
        FROM {_KEYWORDS} GROUP BY ALL)
    QUALIFY rank_no <= 20"""

SENSITIVE_SEARCH_TERMS = f"""
    SELECT cur_date, word, count(*) AS search_count, count(DISTINCT mid) AS device_count
    FROM {SEARCHES} JOIN ({SENSITIVE_WORDS}) ON word = {trim("item")}
    GROUP BY ALL"""

EXACT_KEYWORD_COUNTS = (
    f"SELECT keyword, count(*) AS keyword_count FROM {_KEYWORDS} GROUP BY ALL"
)
