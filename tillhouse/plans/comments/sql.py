"""DuckDB reference queries that compute the comment jobs' expected output from the raw inputs."""

from tillhouse.plans.dimensions.sql import DIM_LOAD
from tillhouse.sources.sql import (
    SENSITIVE_WORDS,
    lookup_cell,
    select_table_changes,
    field,
    fields,
    row_exists,
    latest,
    lower,
    parse_money,
    partition_date,
    text,
    time_field,
    parse_integer,
)

_COMMENTS = f"""(
    SELECT *, {fields("id", "user_id", "sku_id", "appraise", "comment_txt")} FROM {select_table_changes("comment_info")})"""
_RATING_NAME = lookup_cell("dim_base_dic", "appraise", "dic_name")

CURRENT_COMMENTS = f"(FROM {_COMMENTS} {latest('id')} AND op != 'd')"

DWD_INTERACTION_COMMENT_INFO = f"""
    SELECT id, user_id, sku_id, appraise, {_RATING_NAME} AS appraise_name, comment_txt, commit_ms AS ts
    FROM (FROM {_COMMENTS} WHERE op != 'd' AND {row_exists("dim_base_dic", "appraise")} {latest("id")})"""

COMMENT_ORDER_FACT = f"""
    SELECT msg_seq AS comment_seq, order_seq, {parse_integer("c.id")} AS id, op, ts_ms, {parse_integer("c.user_id")} AS user_id,
        {parse_integer("c.sku_id")} AS sku_id, {parse_integer(field("spu_id"))} AS spu_id, {parse_integer(field("order_id"))} AS order_id,
        appraise, coalesce({_RATING_NAME}, 'N/A') AS dic_name, comment_txt,
        {time_field("create_time")} AS create_time, info_op, info_tm_ms,
        {text("info", "user_id")} AS info_user_id, {text("info", "province_id")} AS info_province_id,
        {text("info", "order_status")} AS info_order_status,
        {parse_money(text("info", "total_amount"))} AS info_total_amount,
        {text("info", "trade_body")} AS info_trade_body, {partition_date("ts_ms")} AS ds
    FROM {_COMMENTS} c JOIN (
        SELECT msg_seq AS order_seq, op AS info_op, ts_ms AS info_tm_ms, image AS info
        FROM {select_table_changes("order_info")}) ON {text("info", "id")} = {field("order_id")}
    WHERE op != 'd' AND abs(ts_ms - info_tm_ms) <= 60000"""

SENSITIVE_WORD_LOAD = SENSITIVE_WORDS

_OCCURRENCES = f"""(
    FROM (
        SELECT id, user_id, word, lowered, unnest(range(1, length(lowered) + 1)) AS place
        FROM (SELECT *, {lower("comment_txt")} AS lowered FROM {CURRENT_COMMENTS})
        JOIN (SELECT DISTINCT {lower("w.word")} AS word FROM ({SENSITIVE_WORDS}) w) ON contains(lowered, word))
    WHERE substring(lowered, place, length(word)) = word)"""

SENSITIVE_COMMENT_HITS = f"""
    SELECT id AS comment_id, word, user_id, count(*)::INT AS hit_count, min(place)::INT AS first_position
    FROM {_OCCURRENCES} GROUP BY ALL"""

COMMENT_MODERATION = f"""
    WITH covered AS (
        SELECT id, list_distinct(flatten(list(range(place, place + length(word))))) AS places
        FROM {_OCCURRENCES} GROUP BY id)
    SELECT id, user_id, sku_id, coalesce({_RATING_NAME}, 'N/A') AS appraise_name,
        CASE WHEN places IS NULL THEN comment_txt ELSE array_to_string(list_transform(
            range(1, length(comment_txt) + 1),
            lambda place: if(list_contains(places, place), '*', substring(comment_txt, place, 1))), '')
        END AS masked_txt,
        coalesce(len(places), 0)::INT AS masked_count, places IS NOT NULL AS flagged
    FROM {CURRENT_COMMENTS} LEFT JOIN covered USING (id)"""

COMMENT_RATING_LOOKUP = f"""
    WITH store AS MATERIALIZED ({DIM_LOAD})
    SELECT id, sku_id, appraise, coalesce({lookup_cell("dim_base_dic", "appraise", "dic_name", "store")}, 'N/A') AS dic_name
    FROM {CURRENT_COMMENTS}"""
