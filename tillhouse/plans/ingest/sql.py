"""DuckDB reference queries that compute the expected output of the ingest jobs from the raw inputs."""

from tillhouse.sources.sql import (
    LOG,
    MESSAGES,
    select_changes,
    field,
    fields,
    latest,
    partition_date,
    format_local_date,
    local_to_epoch_ms,
    format_local_time,
)


def _json_value_sql(row: str, name: str) -> str:
    return f"""json_extract_string({row}, '$."' || {name} || '"')"""


def _changed_fields_sql(left: str, right: str) -> str:
    names = f"list_distinct(list_concat(json_keys({left}), json_keys({right})))"
    return f"list_filter({names}, lambda name: {_json_value_sql(left, 'name')} IS DISTINCT FROM {_json_value_sql(right, 'name')})"


def _rule_changes_sql(table: str) -> str:
    return f"""(
        SELECT {field("source_table")} AS routed_table, {fields("source_type", "sink_table", "sink_columns")},
            op, ts_ms, msg_seq
        FROM {select_changes(f"source_table = '{table}'", "config_changes")})"""


ODS_CDC_RELAY = f"""
    SELECT coalesce(source_table, '_other') AS source_table,
        {partition_date("coalesce(ts_ms, t.append_ms)")} AS ds, op, count(*) AS message_count,
        sum(strlen(t.payload))::BIGINT AS payload_bytes, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq
    FROM topic_db t LEFT JOIN {select_changes()} USING (msg_seq)
    WHERE t.payload IS NOT NULL
    GROUP BY ALL"""

ODS_SNAPSHOT_PUBLISH = f"""
    SELECT 'ods_order_info' AS source_table, 'r' AS op, 1739980800000 AS ts_ms, order_id, user_id, item_id,
        category_id, {local_to_epoch_ms("order_time")} AS order_time_ms, price
    FROM ods_order_info"""

CDC_CURRENT_ROWS = f"""
    SELECT source_table, row_id, op, ts_ms, msg_seq, change_count, image::VARCHAR AS row_json
    FROM (
        SELECT *, if(source_table = 'base_dic', {field("dic_code")}, {field("id")}) AS row_id,
            count(*) OVER (PARTITION BY source_table, row_id) AS change_count
        FROM {select_changes("source_db = 'shop'")} {latest("source_table", "row_id")})
    WHERE op != 'd'"""

DWD_BASE_DB = f"""
    WITH ruled AS (
        SELECT m.msg_seq, m.image, m.ts_ms, r.op, r.sink_table, r.sink_columns
        FROM {MESSAGES} m JOIN {_rule_changes_sql("table_process_dwd")} r
            ON r.routed_table = m.source_table AND r.source_type = m.change_type AND r.ts_ms <= m.ts_ms
        QUALIFY row_number() OVER (PARTITION BY m.msg_seq ORDER BY r.ts_ms DESC, r.msg_seq DESC) = 1),
    routed AS (FROM ruled WHERE op != 'd' AND sink_table != '')
    SELECT msg_seq, field_name, sink_table, {_json_value_sql("image", "field_name")} AS field_text
    FROM (SELECT *, unnest(json_keys(image)) AS field_name FROM routed)
    WHERE list_contains(string_split(sink_columns, ','), field_name) AND field_name != 'ts'
    UNION ALL
    SELECT msg_seq, 'ts', sink_table, ts_ms::VARCHAR FROM routed"""

ROUTING_RULE_COVERAGE = f"""
    WITH dim AS (FROM {_rule_changes_sql("table_process_dim")} {latest("routed_table")}),
    fact AS (FROM {_rule_changes_sql("table_process_dwd")} {latest("routed_table", "source_type")})
    SELECT t.*, dim.sink_table AS dim_sink, dim.sink_columns AS dim_columns,
        fact.sink_table AS fact_sink, fact.sink_columns AS fact_columns
    FROM (SELECT source_table, change_type, count(*) AS message_count FROM {MESSAGES} GROUP BY ALL) t
    LEFT JOIN dim ON dim.routed_table = source_table AND dim.op != 'd'
    LEFT JOIN fact ON fact.routed_table = source_table AND fact.source_type = change_type AND fact.op != 'd'"""

CDC_DECODE = f"""
    SELECT msg_seq, shape, source_db, source_table, change_type, {field("id")} AS row_id, ts_ms, commit_ms,
        {format_local_time("ts_ms")} AS change_time, {partition_date("ts_ms")} AS ds,
        CASE WHEN altered IS NOT NULL THEN coalesce(array_to_string(list_sort(altered), ','), '') END
            AS changed_fields
    FROM (
        SELECT *, CASE WHEN change_type != 'update' OR old_row IS NULL THEN NULL
            WHEN shape = 'flat' THEN json_keys(old_row)
            WHEN new_row IS NOT NULL THEN {_changed_fields_sql("old_row", "new_row")} END AS altered
        FROM {MESSAGES})"""

CDC_GAP_CHECK = f"""
    WITH once AS (
        SELECT *, {field("id")} AS row_id FROM {select_changes("source_db = 'shop'")}
        QUALIFY row_id IS NOT NULL AND msg_seq = min(msg_seq) OVER (PARTITION BY payload)),
    chained AS (
        SELECT *, lag(msg_seq) OVER life AS previous_seq, lag(op) OVER life AS previous_op,
            lag(image) OVER life AS previous_image
        FROM once WINDOW life AS (PARTITION BY source_table, row_id ORDER BY ts_ms, msg_seq))
    SELECT msg_seq, source_table, row_id, op,
        CASE WHEN coalesce(previous_op, 'd') = 'd' THEN 'no_origin'
            WHEN coalesce(len(json_keys(old_row)), 0) = 0 THEN 'no_before'
            WHEN len({_changed_fields_sql("old_row", "previous_image")}) > 0 THEN 'mismatch' END AS problem,
        previous_seq
    FROM chained
    WHERE op IN ('u', 'd') AND problem IS NOT NULL"""

DELIVERY_LAG_DAILY = f"""
    SELECT topic, {format_local_date("append_ms")} AS cur_date, count(*) AS message_count,
        count(*) FILTER (append_ms > ts + 3000) AS over_3s_count,
        count(*) FILTER (append_ms > ts + 60000) AS over_minute_count,
        count(*) FILTER (append_ms > ts + 3600000) AS over_hour_count, max(append_ms - ts) AS max_lag_ms
    FROM (
        SELECT 'topic_log' AS topic, append_ms, ts FROM {LOG} WHERE reason IS NULL
        UNION ALL SELECT 'topic_db', append_ms, ts_ms FROM {select_changes()})
    GROUP BY ALL"""
