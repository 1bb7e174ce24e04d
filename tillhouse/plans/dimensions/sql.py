"""DuckDB reference queries that compute the dimension jobs' expected output from the raw inputs."""

from tillhouse.sources.sql import (
    amount_fields,
    lookup_cell,
    select_changes,
    select_table_changes,
    field,
    fields,
    row_exists,
    latest,
    parse_money,
)

_RULES = f"""(
    SELECT {field("source_table")} AS routed_table, op, ts_ms, msg_seq,
        {fields("sink_table", "sink_family", "sink_columns", "sink_row_key")}
    FROM {select_changes("source_table = 'table_process_dim'", "config_changes")}
    WHERE routed_table != '' AND sink_table != '')"""


def _dim_load_sql(database: str) -> str:
    return f"""
    WITH ruled AS (
        SELECT c.*, r.op AS rule_op, r.sink_table AS dim_table, r.sink_columns,
            json_extract_string(image, '$."' || r.sink_row_key || '"') AS row_key
        FROM {select_changes(f"source_db = '{database}'")} c JOIN {_RULES} r
            ON r.routed_table = c.source_table AND r.ts_ms <= c.ts_ms
        QUALIFY row_number() OVER (PARTITION BY c.msg_seq ORDER BY r.ts_ms DESC, r.msg_seq DESC) = 1),
    applied AS (FROM ruled WHERE rule_op != 'd' AND row_key != ''),
    written AS (
        SELECT *, -1 AS ts_ms, 0 AS msg_seq FROM dim_store
        UNION ALL
        SELECT dim_table, row_key, qualifier, json_extract_string(image, '$."' || qualifier || '"') AS cell_text,
            ts_ms, msg_seq
        FROM (SELECT *, unnest(json_keys(image)) AS qualifier FROM applied WHERE op != 'd')
        WHERE list_contains(string_split(sink_columns, ','), qualifier) AND cell_text != '')
    SELECT dim_table, row_key, qualifier, cell_text
    FROM written w
    WHERE NOT EXISTS (FROM {_RULES} r WHERE r.op IN ('u', 'd') AND r.sink_table = w.dim_table AND r.ts_ms > w.ts_ms)
        AND NOT EXISTS (
            FROM applied d WHERE d.op = 'd' AND d.dim_table = w.dim_table AND d.row_key = w.row_key
                AND (d.ts_ms, d.msg_seq) > (w.ts_ms, w.msg_seq))
    {latest("dim_table", "row_key", "qualifier")}"""


DIM_LOAD = _dim_load_sql("shop")

DIM_SOURCE_DATABASE_DIFF = f"""
    SELECT dim_table, row_key, qualifier,
        CASE WHEN in_right IS NULL THEN 'left_only' WHEN in_left IS NULL THEN 'right_only' ELSE 'changed' END
            AS difference,
        l.cell_text AS left_text, r.cell_text AS right_text
    FROM (SELECT *, true AS in_left FROM ({DIM_LOAD})) l
    FULL JOIN (SELECT *, true AS in_right FROM ({_dim_load_sql("shop_trial")})) r USING (dim_table, row_key, qualifier)
    WHERE difference != 'changed' OR l.cell_text IS DISTINCT FROM r.cell_text"""

DIM_TABLE_CATALOGUE = f"""
    WITH ruled AS (
        SELECT sink_table AS dim_table, sink_family AS column_family, op = 'd' AS is_dropped,
            max(ts_ms) FILTER (op IN ('u', 'd')) OVER (PARTITION BY sink_table) AS emptied_ms
        FROM {_RULES} {latest("sink_table")}),
    sizes AS (
        SELECT dim_table, count(DISTINCT row_key) AS row_count, count(*) AS cell_count
        FROM ({DIM_LOAD}) GROUP BY ALL)
    SELECT dim_table, column_family, coalesce(is_dropped, false) AS is_dropped, emptied_ms,
        coalesce(row_count, 0) AS row_count, coalesce(cell_count, 0) AS cell_count
    FROM ruled FULL JOIN sizes USING (dim_table)"""

DIM_BULK_DELETE = f"""
    WITH last_changes AS (
        SELECT 'dim_' || source_table AS dim_table, op,
            if(source_table = 'base_dic', {field("dic_code")}, {field("id")}) AS row_key
        FROM {select_changes("source_db = 'shop'")} {latest("dim_table", "row_key")})
    SELECT dim_table, count(DISTINCT row_key) AS rows_before,
        count(DISTINCT row_key) FILTER (op = 'd') AS rows_deleted,
        count(DISTINCT row_key) FILTER (op IS DISTINCT FROM 'd') AS rows_after,
        count(*) FILTER (op IS DISTINCT FROM 'd') AS cells_after
    FROM dim_store LEFT JOIN last_changes USING (dim_table, row_key)
    GROUP BY ALL"""

DIM_HASHED_KEY_EXPORT = f"""
    SELECT dim_table, row_key, md5(row_key) AS hashed_key, count(*) AS cell_count,
        json_group_object(qualifier, cell_text)::VARCHAR AS row_json
    FROM ({DIM_LOAD})
    GROUP BY dim_table, row_key"""


def join_sku_attributes(query: str, store: str) -> str:
    """Return SQL that enriches `query` with SKU, product, trademark and category attributes by sku_id."""
    for table, key, column, qualifier in [
        ("dim_sku_info", "sku_id", "sku_name", "sku_name"),
        ("dim_sku_info", "sku_id", "spu_id", "spu_id"),
        ("dim_spu_info", "spu_id", "spu_name", "spu_name"),
        ("dim_sku_info", "sku_id", "trademark_id", "tm_id"),
        ("dim_base_trademark", "trademark_id", "trademark_name", "tm_name"),
        ("dim_sku_info", "sku_id", "category3_id", "category3_id"),
        ("dim_base_category3", "category3_id", "category3_name", "name"),
        ("dim_base_category3", "category3_id", "category2_id", "category2_id"),
        ("dim_base_category2", "category2_id", "category2_name", "name"),
        ("dim_base_category2", "category2_id", "category1_id", "category1_id"),
        ("dim_base_category1", "category1_id", "category1_name", "name"),
    ]:
        query = f"SELECT *, {lookup_cell(table, key, qualifier, store)} AS {column} FROM ({query})"
    return query


_SKUS = "SELECT DISTINCT row_key AS sku_id FROM store WHERE dim_table = 'dim_sku_info'"

SKU_DIM_SNOWFLAKE = f"""
    WITH store AS MATERIALIZED ({DIM_LOAD})
    SELECT sku_id, sku_name, {parse_money("price_text")} AS price, * EXCLUDE (sku_id, sku_name, price_text)
    FROM (
        SELECT *, {lookup_cell("dim_sku_info", "sku_id", "price", "store")} AS price_text
        FROM ({join_sku_attributes(_SKUS, "store")}))"""

USER_DIM_HISTORY = f"""
    WITH states AS (
        SELECT {field("id")} AS user_id, ts_ms, op != 'd' AS is_there,
            CASE WHEN is_there THEN {field("nick_name")} END AS nick_name,
            CASE WHEN is_there THEN {field("user_level")} END AS user_level
        FROM {select_table_changes("user_info", "source_db = 'shop'")} {latest("user_id", "ts_ms")}),
    turns AS (
        FROM states
        WINDOW life AS (PARTITION BY user_id ORDER BY ts_ms)
        QUALIFY is_there IS DISTINCT FROM lag(is_there) OVER life
            OR nick_name IS DISTINCT FROM lag(nick_name) OVER life
            OR user_level IS DISTINCT FROM lag(user_level) OVER life)
    SELECT user_id, (sum(is_there::INT) OVER life)::INT AS version_no, nick_name, user_level,
        ts_ms AS valid_from_ms, lead(ts_ms) OVER life AS valid_to_ms
    FROM turns
    WINDOW life AS (PARTITION BY user_id ORDER BY ts_ms)
    QUALIFY is_there"""

ORDER_LINE_SKU_AS_OF = f"""
    WITH lines AS (
        SELECT {fields("id", "sku_id")}, {amount_fields("order_price")}, ts_ms
        FROM {select_table_changes("order_detail", "op = 'c'")} {latest("id")}),
    dated AS (
        SELECT l.*, s.op, s.image
        FROM lines l LEFT JOIN {select_table_changes("sku_info", "source_db = 'shop'")} s
            ON {field("id")} = l.sku_id AND s.ts_ms <= l.ts_ms
        QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY s.ts_ms DESC, s.msg_seq DESC) = 1),
    based AS (
        SELECT *, CASE WHEN op != 'd' THEN 'change'
            WHEN op IS NULL AND {row_exists("dim_sku_info", "sku_id")} THEN 'store' ELSE 'none' END AS basis
        FROM dated),
    listed AS (
        SELECT *,
            CASE basis WHEN 'change' THEN {field("sku_name")}
                WHEN 'store' THEN {lookup_cell("dim_sku_info", "sku_id", "sku_name")} END AS list_name,
            CASE basis WHEN 'change' THEN {field("price")}
                WHEN 'store' THEN {lookup_cell("dim_sku_info", "sku_id", "price")} END AS price_text
        FROM based)
    SELECT id, sku_id, order_price, list_name, {parse_money("price_text")} AS list_price, basis FROM listed"""
