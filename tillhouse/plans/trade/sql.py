"""DuckDB reference queries that compute the expected output of the trade jobs from the raw inputs."""

from tillhouse.plans.comments.sql import DWD_INTERACTION_COMMENT_INFO
from tillhouse.plans.dimensions.sql import SKU_DIM_SNOWFLAKE, join_sku_attributes
from tillhouse.sources.sql import (
    MESSAGES,
    PAGE_VIEWS,
    amount_fields,
    lookup_cell,
    select_changes,
    select_table_changes,
    field,
    fields,
    row_exists,
    latest,
    parse_money,
    sum_money,
    partition_date,
    safe_divide,
    format_local_date,
    format_local_time,
    text,
    time_field,
    parse_integer,
    window,
)

_DIMENSION_COLUMNS = "order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id"
_PRICING_COLUMNS = (
    "sku_num, split_original_amount, split_activity_amount, split_coupon_amount"
)


def _inserts_sql(table: str, columns: str) -> str:
    return f"""(SELECT {columns}, ts_ms, msg_seq, commit_ms FROM {select_table_changes(table, "op = 'c'")})"""


def _status_transitions_sql(table: str, status_field: str, target_status: str) -> str:
    predicate = f"{text('old_row', status_field)} IS NOT NULL AND {text('new_row', status_field)} = '{target_status}'"
    return select_table_changes(table, f"op = 'u' AND {predicate}")


LINE_INSERTS = _inserts_sql(
    "order_detail",
    f"""{fields("id", "order_id", "sku_id", "sku_name")}, {time_field("create_time")} AS create_ms,
        {parse_integer(field("sku_num"), "INT")} AS sku_num,
        {amount_fields("order_price", "split_activity_amount", "split_coupon_amount", "split_total_amount")}""",
)
_ORDERS = _inserts_sql(
    "order_info",
    f"{field('id')} AS order_id, {fields('user_id', 'province_id')}, {amount_fields('total_amount')}",
)
_ACTIVITIES = _inserts_sql(
    "order_detail_activity",
    f"{field('order_detail_id')} AS id, {fields('activity_id', 'activity_rule_id')}",
)
_COUPONS = _inserts_sql(
    "order_detail_coupon", f"{field('order_detail_id')} AS id, {fields('coupon_id')}"
)
_PAYMENTS = f"""(
    SELECT {fields("order_id")}, {field("payment_type")} AS payment_type_code,
        {time_field("callback_time")} AS callback_ms, ts_ms, msg_seq, commit_ms
    FROM {_status_transitions_sql("payment_info", "payment_status", "1602")})"""

DWD_TRADE_ORDER_DETAIL = f"""
    SELECT id, {_DIMENSION_COLUMNS}, {format_local_date("create_ms")} AS date_id, {format_local_time("create_ms")} AS create_time, sku_num,
        (sku_num * order_price::DECIMAL(26, 2))::DECIMAL(26, 2) AS split_original_amount,
        split_activity_amount, split_coupon_amount, split_total_amount, l.commit_ms AS ts_ms
    FROM (FROM {LINE_INSERTS} {latest("id")}) l
    JOIN (FROM {_ORDERS} {latest("order_id")}) USING (order_id)
    LEFT JOIN (FROM {_ACTIVITIES} {latest("id")}) USING (id)
    LEFT JOIN (FROM {_COUPONS} {latest("id")}) USING (id)"""

_DATED_LINES = f"(SELECT *, {format_local_date('ts_ms')} AS cur_date FROM ({DWD_TRADE_ORDER_DETAIL}) WHERE ts_ms IS NOT NULL)"


def _latest_match_by_capture_sql(right_sql: str, join_key: str) -> str:
    return f"""LATERAL (
        FROM {right_sql} p WHERE p.{join_key} = l.{join_key} AND abs(p.ts_ms - l.ts_ms) <= 10000
        ORDER BY p.ts_ms DESC, p.msg_seq DESC LIMIT 1)"""


ORDER_DETAIL_BOUNDED_JOIN = f"""
    SELECT l.id, l.order_id, sku_id, user_id, province_id, activity_id, coupon_id, split_total_amount
    FROM (FROM {LINE_INSERTS} {latest("id")}) l
    JOIN {_latest_match_by_capture_sql(_ORDERS, "order_id")} o ON true
    LEFT JOIN {_latest_match_by_capture_sql(_ACTIVITIES, "id")} a ON true
    LEFT JOIN {_latest_match_by_capture_sql(_COUPONS, "id")} c ON true"""

DWD_TRADE_ORDER_CANCEL = f"""
    WITH cancellations AS MATERIALIZED (
        SELECT {field("id")} AS order_id, {time_field("operate_time")} AS cancel_ms, commit_ms
        FROM {_status_transitions_sql("order_info", "order_status", "1003")}
        WHERE {text("old_row", "order_status")} = '1001' {latest("order_id")})
    SELECT id, {_DIMENSION_COLUMNS}, {format_local_date("cancel_ms")} AS date_id, {format_local_time("cancel_ms")} AS cancel_time,
        {_PRICING_COLUMNS}, split_total_amount, commit_ms AS ts_ms
    FROM ({DWD_TRADE_ORDER_DETAIL}) JOIN cancellations USING (order_id)"""

DWD_TRADE_ORDER_PAYMENT_SUCCESS = f"""
    SELECT id AS order_detail_id, {_DIMENSION_COLUMNS}, payment_type_code,
        {lookup_cell("dim_base_dic", "payment_type_code", "dic_name")} AS payment_type_name,
        {format_local_time("callback_ms")} AS callback_time, {_PRICING_COLUMNS}, split_total_amount AS split_payment_amount,
        commit_ms AS ts_ms
    FROM ({DWD_TRADE_ORDER_DETAIL})
    JOIN (FROM {_PAYMENTS} WHERE {row_exists("dim_base_dic", "payment_type_code")} {latest("order_id")})
        USING (order_id)"""

PAYMENT_ORDER_INTERVAL_JOIN = f"""
    SELECT p.msg_seq AS payment_seq, l.msg_seq AS line_seq, order_id, id AS order_detail_id, payment_type_code,
        p.commit_ms AS pay_ms, l.commit_ms AS line_ms, split_total_amount AS split_payment_amount
    FROM {_PAYMENTS} p JOIN {LINE_INSERTS} l USING (order_id)
    WHERE line_ms BETWEEN pay_ms - 1800000 AND pay_ms + 5000"""

UNPAID_ORDER_TIMEOUTS = f"""
    WITH settlements AS (
        SELECT {fields("order_id")}, ts_ms
        FROM {select_table_changes("payment_info", "op = 'u'")} WHERE {field("payment_status")} = '1602'
        UNION ALL
        SELECT {field("id")}, ts_ms FROM {select_table_changes("order_info", "op = 'u'")} WHERE {field("order_status")} = '1003')
    FROM (
        SELECT order_id, user_id, total_amount, ts_ms + 1805000 AS deadline_ms
        FROM {_ORDERS} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, msg_seq) = 1) o
    WHERE deadline_ms < (SELECT max(ts_ms) FROM {select_changes()})
        AND NOT EXISTS (FROM settlements s WHERE s.order_id = o.order_id AND s.ts_ms <= deadline_ms)"""

DWD_TRADE_ORDER_REFUND = f"""
    WITH requests AS (
        SELECT {fields("id", "user_id", "order_id", "sku_id", "refund_type", "refund_reason_type")},
            {fields("refund_reason_txt")}, {time_field("create_time")} AS create_ms,
            {parse_integer(field("refund_num"), "INT")} AS refund_num, {amount_fields("refund_amount")}, commit_ms
        FROM {select_table_changes("order_refund_info", "op = 'c'")}
        WHERE {row_exists("dim_base_dic", field("refund_type"))} AND {row_exists("dim_base_dic", field("refund_reason_type"))}
        {latest("id")}),
    refunding AS (
        SELECT {field("id")} AS order_id, {fields("province_id")}
        FROM {_status_transitions_sql("order_info", "order_status", "1005")} {latest("order_id")})
    SELECT id, user_id, order_id, sku_id, province_id, {format_local_date("create_ms")} AS date_id,
        {format_local_time("create_ms")} AS create_time, refund_type AS refund_type_code,
        {lookup_cell("dim_base_dic", "refund_type", "dic_name")} AS refund_type_name,
        refund_reason_type AS refund_reason_type_code,
        {lookup_cell("dim_base_dic", "refund_reason_type", "dic_name")} AS refund_reason_type_name,
        refund_reason_txt, refund_num, refund_amount, commit_ms AS ts_ms
    FROM requests JOIN refunding USING (order_id)"""

DWD_TRADE_REFUND_PAYMENT_SUCCESS = f"""
    WITH payments AS (
        SELECT {fields("id", "order_id", "sku_id", "payment_type")}, {time_field("callback_time")} AS callback_time,
            {amount_fields("total_amount")}, ts_ms
        FROM {select_table_changes("refund_payment", "op = 'r'")} WHERE {field("refund_status")} = '1602' {latest("id")}),
    requests AS (
        SELECT {fields("order_id", "sku_id")}, {parse_integer(field("refund_num"), "INT")} AS refund_num
        FROM {select_table_changes("order_refund_info", "op = 'r'")} WHERE {field("refund_status")} = '0705'
        {latest("order_id", "sku_id")}),
    refunded AS (
        SELECT {field("id")} AS order_id, {fields("user_id", "province_id")}
        FROM {select_table_changes("order_info", "op = 'r'")} WHERE {field("order_status")} = '1006' {latest("order_id")})
    SELECT id, user_id, order_id, sku_id, province_id, payment_type AS payment_type_code,
        {format_local_date("callback_time")} AS date_id, callback_time, refund_num, total_amount AS refund_amount, ts_ms
    FROM payments JOIN requests USING (order_id, sku_id) JOIN refunded USING (order_id)"""

_CART_ADDITIONS = f"""(
    SELECT msg_seq, {fields("id", "user_id", "sku_id")},
        TRY_CAST(if(op = 'c', new_num, new_num - old_num) AS INT) AS sku_num, commit_ms, ts_ms
    FROM (
        SELECT *, {parse_integer(text("old_row", "sku_num"))} AS old_num, {parse_integer(text("new_row", "sku_num"))} AS new_num
        FROM {select_table_changes("cart_info")})
    WHERE id IS NOT NULL AND (op = 'c' OR op = 'u' AND new_num >= old_num))"""

DWD_TRADE_CART_ADD = f"SELECT msg_seq, id, user_id, sku_id, sku_num, commit_ms AS ts_ms FROM {_CART_ADDITIONS}"

DWD_TRADE_CART_ADD_LATEST = f"""
    SELECT id, msg_seq, user_id, sku_id, sku_num, commit_ms AS ts_ms FROM (FROM {_CART_ADDITIONS} {latest("id")})"""

DWS_TRADE_CART_ADD_UU_WINDOW = f"""
    SELECT {window("first_ms", 2)}, count(*) AS cart_add_uu_ct
    FROM (
        SELECT min(ts_ms) AS first_ms FROM ({DWD_TRADE_CART_ADD}) WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
        GROUP BY user_id, {format_local_date("ts_ms")})
    GROUP BY ALL"""

_LATEST_KNOWN_CART_VALUES = ", ".join(
    f"last(c.{column} ORDER BY c.ts_ms, msg_seq) FILTER (c.{column} IS NOT NULL) AS {column}"
    for column in (
        "is_ordered",
        "sku_num",
        "create_time",
        "user_id",
        "sku_id",
        "sku_name",
        "operate_time",
    )
)

CART_LAKE_MERGE = f"""
    SELECT id, ds, max(c.ts_ms) AS ts_ms, {_LATEST_KNOWN_CART_VALUES}
    FROM (
        SELECT coalesce({parse_integer(field("id"))}, 0) AS id, {partition_date("ts_ms")} AS ds, ts_ms, msg_seq,
            coalesce({parse_integer(field("is_ordered"), "INT")}, 0) AS is_ordered,
            coalesce({parse_integer(field("sku_num"), "INT")}, 0) AS sku_num,
            coalesce({parse_integer(field("sku_id"))}, 0) AS sku_id, {fields("user_id", "sku_name")},
            {time_field("create_time")} AS create_time, {time_field("operate_time")} AS operate_time
        FROM {select_table_changes("cart_info", "op IN ('c', 'u')")}) c
    GROUP BY id, ds"""

CART_CONVERSION = f"""
    SELECT sku_id, count(*) AS cart_count, count(*) FILTER (order_day = first_day) AS same_day_count,
        count(*) FILTER (order_day > first_day) AS later_count, count(*) FILTER (order_day IS NULL) AS never_count,
        {safe_divide("count(order_day)", "count(*)")} AS conversion_rate
    FROM (
        SELECT first(sku_id ORDER BY ds) AS sku_id, min(ds) AS first_day, min(ds) FILTER (is_ordered = 1) AS order_day
        FROM ({CART_LAKE_MERGE}) GROUP BY id)
    GROUP BY sku_id"""


def sku_windows_sql(lines_sql: str) -> str:
    window_totals_sql = f"""
        SELECT {window("ts_ms", 10)}, sku_id, {sum_money("split_original_amount")} AS original_amount,
            {sum_money("split_activity_amount")} AS activity_reduce_amount,
            {sum_money("split_coupon_amount")} AS coupon_reduce_amount,
            {sum_money("split_total_amount")} AS order_amount
        FROM ({lines_sql}) WHERE ts_ms IS NOT NULL GROUP BY ALL"""
    return f"""
        SELECT COLUMNS(lambda name: name NOT LIKE '%amount'), COLUMNS('.*amount')
        FROM ({join_sku_attributes(window_totals_sql, "dim_store")})"""


DWS_TRADE_SKU_ORDER_WINDOW = sku_windows_sql(DWD_TRADE_ORDER_DETAIL)

_LINES_WITH_PROVINCE = f"""(
    SELECT *, coalesce({lookup_cell("dim_base_province", "province_id", "name")}, '') AS province_name FROM {_DATED_LINES})"""

DWS_TRADE_PROVINCE_ORDER_WINDOW = f"""
    SELECT {window("ts_ms", 4)}, province_id, province_name, count(DISTINCT order_id) AS order_count,
        {sum_money("split_total_amount")} AS order_amount
    FROM {_LINES_WITH_PROVINCE} GROUP BY ALL"""

RUNNING_DAILY_ORDER_AMOUNT = f"""
    SELECT DISTINCT {format_local_time("ts_ms // 60000 * 60000")} AS stt, cur_date,
        coalesce(sum(split_total_amount) OVER (PARTITION BY ts_ms // 60000), 0)::DECIMAL(26, 2) AS minute_amount,
        coalesce(sum(split_total_amount) OVER so_far, 0)::DECIMAL(26, 2) AS day_amount,
        count(DISTINCT order_id) OVER so_far AS day_orders, count(DISTINCT user_id) OVER so_far AS day_buyers
    FROM {_DATED_LINES}
    WINDOW so_far AS (PARTITION BY cur_date ORDER BY ts_ms // 60000)"""

_LINE_VERSIONS = f"""(
    SELECT msg_seq, append_ms, {fields("id", "order_id", "sku_id")}, {amount_fields("split_total_amount")}, commit_ms
    FROM {select_table_changes("order_detail", "op IN ('c', 'u')")} WHERE id IS NOT NULL)"""

ORDER_DETAIL_RETRACT = f"""
    SELECT msg_seq, 1 AS sign, id, order_id, sku_id, split_total_amount, commit_ms AS ts_ms FROM {_LINE_VERSIONS}
    UNION ALL
    SELECT lead(msg_seq) OVER (PARTITION BY id ORDER BY msg_seq) AS next_seq, -1, id, order_id, sku_id,
        -split_total_amount, commit_ms
    FROM {_LINE_VERSIONS} QUALIFY next_seq IS NOT NULL"""

ORDER_DETAIL_TIMED_DEDUP = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY append_ms, msg_seq) AS arrival_no FROM {_LINE_VERSIONS}),
    held AS (
        SELECT *, append_ms AS hold_start_ms FROM numbered WHERE arrival_no = 1
        UNION ALL
        SELECT n.*, if(n.append_ms < h.hold_start_ms + 5000, h.hold_start_ms, n.append_ms)
        FROM held h JOIN numbered n ON n.id = h.id AND n.arrival_no = h.arrival_no + 1)
    SELECT id, hold_start_ms, count(*) OVER (PARTITION BY id, hold_start_ms) AS version_count, msg_seq,
        split_total_amount, commit_ms AS ts_ms
    FROM held
    QUALIFY row_number() OVER (
        PARTITION BY id, hold_start_ms ORDER BY commit_ms DESC NULLS LAST, arrival_no DESC) = 1"""

ORDER_STATUS_TRANSITIONS = f"""
    SELECT cur_date, from_status, to_status, count(DISTINCT id) AS order_count, count(*) AS change_count
    FROM (
        SELECT {format_local_date("ts_ms")} AS cur_date, {text("old_row", "order_status")} AS from_status,
            {text("new_row", "order_status")} AS to_status, {fields("id")}
        FROM {select_table_changes("order_info", "op = 'u'")})
    WHERE id IS NOT NULL AND to_status IS NOT NULL AND from_status IS DISTINCT FROM to_status
    GROUP BY ALL"""

ORDER_LIFECYCLE = f"""
    SELECT id AS order_id, first(o.user_id ORDER BY ts_ms, msg_seq) FILTER (op = 'c') AS user_id,
        first(o.province_id ORDER BY ts_ms, msg_seq) FILTER (op = 'c') AS province_id,
        min(ts_ms) FILTER (op = 'c') AS created_ms,
        min(ts_ms) FILTER (op = 'u' AND o.order_status = '1002') AS paid_ms,
        min(ts_ms) FILTER (op = 'u' AND o.order_status = '1003') AS cancelled_ms,
        min(ts_ms) FILTER (op = 'u' AND o.order_status = '1004') AS received_ms,
        min(ts_ms) FILTER (op = 'u' AND o.order_status = '1005') AS refund_asked_ms,
        min(ts_ms) FILTER (op = 'u' AND o.order_status = '1006') AS refunded_ms,
        last(o.order_status ORDER BY ts_ms, msg_seq) AS order_status,
        last(o.total_amount ORDER BY ts_ms, msg_seq) AS total_amount,
        last(op ORDER BY ts_ms, msg_seq) = 'd' AS is_deleted
    FROM (
        SELECT *, {fields("id", "user_id", "province_id", "order_status")}, {amount_fields("total_amount")}
        FROM {select_table_changes("order_info")}) o
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING created_ms IS NOT NULL"""

ORDER_AMOUNT_RECONCILIATION = f"""
    WITH heads AS (
        SELECT {field("id")} AS order_id, {amount_fields("total_amount")}, op
        FROM {select_table_changes("order_info")} {latest("order_id")} AND op != 'd'),
    lines AS (
        SELECT {fields("id", "order_id")}, {parse_money(field("split_total_amount"))} AS amount
        FROM {select_table_changes("order_detail")} {latest("id")} AND op != 'd' AND order_id IS NOT NULL)
    SELECT order_id,
        CASE WHEN op IS NULL THEN 'no_order' WHEN count(id) = 0 THEN 'no_lines'
            WHEN total_amount IS NULL OR count(amount) < count(id) THEN 'bad_amount'
            WHEN total_amount != sum(amount) THEN 'mismatch' END AS problem,
        total_amount, count(id) AS line_count, {sum_money("amount")} AS line_amount
    FROM heads FULL JOIN lines USING (order_id)
    GROUP BY order_id, op, total_amount
    HAVING problem IS NOT NULL"""

DIMENSION_LOOKUP_MISSES = f"""
    WITH lookups (source_table, field_name, dim_table) AS (VALUES
        ('comment_info', 'appraise', 'dim_base_dic'), ('payment_info', 'payment_type', 'dim_base_dic'),
        ('order_refund_info', 'refund_type', 'dim_base_dic'),
        ('order_refund_info', 'refund_reason_type', 'dim_base_dic'),
        ('order_info', 'province_id', 'dim_base_province'), ('order_detail', 'sku_id', 'dim_sku_info'))
    SELECT source_table, field_name, row_key AS missing_key, count(DISTINCT id) AS row_count,
        min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
    FROM (
        SELECT *, {fields("id")}, json_extract_string(image, '$.' || field_name) AS row_key
        FROM {select_changes("op != 'd'")} JOIN lookups USING (source_table))
    ANTI JOIN dim_store USING (dim_table, row_key)
    WHERE id IS NOT NULL
    GROUP BY ALL"""

PROVINCE_DAILY_RANKING = f"""
    SELECT *, {safe_divide("order_amount", "sum(order_amount) OVER (PARTITION BY cur_date)")} AS amount_share,
        (rank() OVER (PARTITION BY cur_date ORDER BY order_amount DESC))::INT AS rank_no
    FROM (
        SELECT cur_date, province_id, province_name, count(DISTINCT order_id) AS order_count,
            {sum_money("split_total_amount")} AS order_amount
        FROM {_LINES_WITH_PROVINCE} GROUP BY ALL)"""


def _promotion_usage_sql(kind: str) -> str:
    return f"""
        SELECT cur_date, '{kind}' AS promotion_kind, {kind}_id AS promotion_id,
            {lookup_cell(f"dim_{kind}_info", f"{kind}_id", f"{kind}_name")} AS promotion_name,
            split_original_amount, split_{kind}_amount AS reduction
        FROM {_DATED_LINES} WHERE {kind}_id IS NOT NULL"""


PROMOTION_SUBSIDY_DAILY = f"""
    SELECT *, {safe_divide("reduce_amount", "original_amount")} AS subsidy_rate
    FROM (
        SELECT cur_date, promotion_kind, promotion_id, promotion_name, count(*) AS line_count,
            {sum_money("split_original_amount")} AS original_amount, {sum_money("reduction")} AS reduce_amount
        FROM ({_promotion_usage_sql("activity")} UNION ALL {_promotion_usage_sql("coupon")}) GROUP BY ALL)"""

TRADEMARK_REFUNDS_AND_REVIEWS = f"""
    WITH facts AS (
        SELECT sku_id, split_payment_amount AS paid FROM ({DWD_TRADE_ORDER_PAYMENT_SUCCESS})
        UNION ALL BY NAME SELECT sku_id, id AS refund_id, refund_amount AS refunded FROM ({DWD_TRADE_ORDER_REFUND})
        UNION ALL BY NAME SELECT sku_id, appraise FROM ({DWD_INTERACTION_COMMENT_INFO})),
    marked AS (SELECT *, {lookup_cell("dim_sku_info", "sku_id", "tm_id")} AS trademark_id FROM facts),
    named AS (SELECT *, {lookup_cell("dim_base_trademark", "trademark_id", "tm_name")} AS trademark_name FROM marked)
    SELECT trademark_id, trademark_name, {sum_money("paid")} AS paid_amount, count(refund_id) AS refund_count,
        {sum_money("refunded")} AS refund_amount, count(appraise) AS comment_count,
        {safe_divide("refund_amount", "paid_amount")} AS refund_rate,
        {safe_divide("count(*) FILTER (appraise = '1201')", "comment_count")} AS good_rate
    FROM named
    GROUP BY trademark_id, trademark_name"""


def _funnel_stage_sql(stage: int) -> str:
    return f"""stage{stage} AS (
        SELECT user_id, cur_date, min(a.ts) AS ts FROM acts a JOIN stage{stage - 1} s USING (user_id, cur_date)
        WHERE kind = {stage} AND a.ts >= s.ts GROUP BY ALL)"""


CONVERSION_FUNNEL_DAILY = f"""
    WITH acts AS MATERIALIZED (
        SELECT *, {format_local_date("ts")} AS cur_date
        FROM (
            SELECT uid AS user_id, ts, CASE page_id WHEN 'home' THEN 1 WHEN 'good_detail' THEN 2 END AS kind
            FROM {PAGE_VIEWS}
            UNION ALL SELECT user_id, ts_ms, 3 FROM ({DWD_TRADE_CART_ADD})
            UNION ALL SELECT user_id, commit_ms, 4 FROM {_ORDERS}
            UNION ALL SELECT {field("user_id")}, commit_ms, 5 FROM {select_table_changes("payment_info", "op = 'u'")}
                WHERE {field("payment_status")} = '1602')
        WHERE user_id != '' AND ts IS NOT NULL),
    stage1 AS (SELECT user_id, cur_date, min(ts) AS ts FROM acts WHERE kind = 1 GROUP BY ALL),
    {", ".join(map(_funnel_stage_sql, range(2, 6)))}
    SELECT cur_date, count(*) AS home_users, count(stage2.ts) AS detail_users, count(stage3.ts) AS cart_users,
        count(stage4.ts) AS order_users, count(stage5.ts) AS paid_users
    FROM stage1 {" ".join(f"LEFT JOIN stage{stage} USING (user_id, cur_date)" for stage in range(2, 6))}
    GROUP BY cur_date"""

ORDER_CHANNEL_ATTRIBUTION = f"""
    SELECT order_id, user_id, total_amount, o.ts_ms AS order_ms, ts AS view_ts, mid, ch
    FROM (FROM {_ORDERS} {latest("order_id")}) o
    LEFT JOIN {PAGE_VIEWS} v ON uid = user_id AND uid != '' AND ts BETWEEN o.ts_ms - 86400000 AND o.ts_ms
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, v.msg_seq DESC) = 1"""

WAREHOUSE_TRADE_DAILY = f"""
    WITH cancelled_lines AS MATERIALIZED (SELECT id, split_total_amount AS cancelled FROM ({DWD_TRADE_ORDER_CANCEL})),
    paid_lines AS MATERIALIZED (
        SELECT order_detail_id AS id, split_payment_amount AS paid FROM ({DWD_TRADE_ORDER_PAYMENT_SUCCESS})),
    categories AS MATERIALIZED (SELECT sku_id, category1_id, category1_name FROM ({SKU_DIM_SNOWFLAKE}))
    SELECT {format_local_date("ts_ms")} AS cur_date, category1_id, category1_name, count(DISTINCT order_id) AS order_count,
        count(DISTINCT user_id) AS buyer_count, {sum_money("split_total_amount")} AS order_amount,
        {sum_money("cancelled")} AS cancelled_amount, {sum_money("paid")} AS paid_amount
    FROM ({DWD_TRADE_ORDER_DETAIL})
    LEFT JOIN categories USING (sku_id) LEFT JOIN cancelled_lines USING (id) LEFT JOIN paid_lines USING (id)
    GROUP BY ALL"""

COUPON_REDEMPTION = f"""
    SELECT get_date, coupon_id, {lookup_cell("dim_coupon_info", "coupon_id", "coupon_name")} AS coupon_name,
        * EXCLUDE (get_date, coupon_id)
    FROM (
        SELECT {format_local_date("get_ms")} AS get_date, coupon_id, count(*) AS claim_count,
            count(DISTINCT user_id) AS user_count, count(used_ms) AS used_count,
            {safe_divide("count(used_ms)", "count(*)")} AS redemption_rate, avg(used_ms - get_ms) AS avg_wait_ms
        FROM (
            SELECT {fields("id", "coupon_id", "user_id")}, change_type,
                {time_field("get_time")} AS get_ms, {time_field("used_time")} AS used_ms
            FROM {MESSAGES} WHERE source_table = 'coupon_use' {latest("id")})
        WHERE change_type != 'delete'
        GROUP BY ALL)"""


def _join_arrival_time(inserts_sql: str) -> str:
    return f"(FROM {inserts_sql} JOIN (SELECT msg_seq, append_ms FROM topic_db) USING (msg_seq))"


def _latest_match_by_arrival_sql(right_sql: str, join_key: str, columns: str) -> str:
    return f"""(
        SELECT l.msg_seq, {columns}
        FROM {_join_arrival_time(LINE_INSERTS)} l JOIN {_join_arrival_time(right_sql)} p USING ({join_key})
        WHERE abs(p.append_ms - l.append_ms) < 10000
        QUALIFY row_number() OVER (PARTITION BY l.msg_seq ORDER BY p.append_ms DESC, p.msg_seq DESC) = 1)"""


ORDER_DETAIL_EXPIRING_JOIN = f"""
    SELECT msg_seq, if(has_order, 'joined', 'expired') AS outcome, id, {_DIMENSION_COLUMNS},
        {format_local_date("create_ms")} AS date_id, {format_local_time("create_ms")} AS create_time, sku_num,
        (sku_num * order_price::DECIMAL(26, 2))::DECIMAL(26, 2) AS split_original_amount,
        split_activity_amount, split_coupon_amount, split_total_amount, commit_ms AS ts_ms
    FROM {LINE_INSERTS}
    LEFT JOIN {_latest_match_by_arrival_sql(_ORDERS, "order_id", "user_id, province_id, true AS has_order")} USING (msg_seq)
    LEFT JOIN {_latest_match_by_arrival_sql(_ACTIVITIES, "id", "activity_id, activity_rule_id")} USING (msg_seq)
    LEFT JOIN {_latest_match_by_arrival_sql(_COUPONS, "id", "coupon_id")} USING (msg_seq)
    WHERE id IS NOT NULL"""

BUYER_LIFETIME_TOTALS = f"""
    SELECT user_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        count(DISTINCT order_date) AS order_days, count(DISTINCT order_id) AS order_count,
        {sum_money("split_total_amount")} AS order_amount, count(DISTINCT paid_id) AS paid_order_count,
        {sum_money("split_payment_amount")} AS paid_amount, {sum_money("refunded")} AS refund_amount,
        (paid_amount - refund_amount)::DECIMAL(26, 2) AS net_amount
    FROM (
        SELECT user_id, order_id, {format_local_date("ts_ms")} AS order_date, split_total_amount FROM ({DWD_TRADE_ORDER_DETAIL})
        UNION ALL BY NAME
        SELECT user_id, order_id AS paid_id, split_payment_amount FROM ({DWD_TRADE_ORDER_PAYMENT_SUCCESS})
        UNION ALL BY NAME
        SELECT user_id, refund_amount AS refunded FROM ({DWD_TRADE_ORDER_REFUND}))
    WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING order_count > 0"""
