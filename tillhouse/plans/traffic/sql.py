"""DuckDB reference queries that compute the expected output of the traffic jobs from the raw inputs."""

from tillhouse.sources.sql import (
    EVENTS,
    LOG,
    LOGINS,
    PAGE_VIEWS,
    select_table_changes,
    epoch_ms,
    field,
    member,
    safe_divide,
    format_local_date,
    text,
    window,
)

_VISITOR_COLUMNS = "mid, uid, is_new, vc, ch, ar"


def _unnest_array_sql(array_field: str) -> str:
    return f"""(
        SELECT *, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS element_no
        FROM (SELECT *, json_extract({member("body", array_field, "ARRAY")}, '$[*]') AS elements FROM {PAGE_VIEWS}))"""


DWD_TRAFFIC_PAGE = f"""
    SELECT msg_seq, {_VISITOR_COLUMNS}, page_id, last_page_id, item, item_type, during_time, ts FROM {PAGE_VIEWS}"""

DWD_TRAFFIC_START = f"SELECT msg_seq, {_VISITOR_COLUMNS}, entry, loading_time, open_ad_id, ts FROM {EVENTS} WHERE is_start"

DWD_TRAFFIC_ERR = f"""
    SELECT msg_seq, {_VISITOR_COLUMNS}, page_id, entry, error_code, error_msg, ts FROM {EVENTS} WHERE has_error"""

DWD_TRAFFIC_DISPLAY = f"""
    SELECT msg_seq, element_no, {_VISITOR_COLUMNS}, page_id, item AS page_item, {text("element", "item")} AS item,
        {text("element", "item_type")} AS item_type, {text("element", "pos_id")} AS pos_id, ts
    FROM {_unnest_array_sql("displays")}"""

DWD_TRAFFIC_ACTION = f"""
    SELECT msg_seq, element_no, {_VISITOR_COLUMNS}, page_id, {text("element", "action_id")} AS action_id,
        {text("element", "item")} AS item, {text("element", "item_type")} AS item_type,
        {epoch_ms(text("element", "ts"))} AS action_ts, ts
    FROM {_unnest_array_sql("actions")}"""

LOG_QUARANTINE = f"SELECT msg_seq, append_ms, device_key, reason, payload FROM {LOG} WHERE reason IS NOT NULL"

DWD_BASE_LOG = f"""
    SELECT 'display' AS branch, msg_seq, element_no, mid, is_new, ts FROM ({DWD_TRAFFIC_DISPLAY})
    UNION ALL SELECT 'action', msg_seq, element_no, mid, is_new, ts FROM ({DWD_TRAFFIC_ACTION})
    UNION ALL SELECT if(is_start, 'start', 'page'), msg_seq, 0, mid, is_new, ts FROM {EVENTS}
    UNION ALL SELECT 'err', msg_seq, 0, mid, is_new, ts FROM {EVENTS} WHERE has_error
    UNION ALL SELECT 'dirty', msg_seq, 0, NULL, NULL, NULL FROM ({LOG_QUARANTINE})"""

DWS_TRAFFIC_VC_CH_AR_IS_NEW_WINDOW = f"""
    SELECT {window("ts", 10)}, vc, ch, ar, is_new, count(*) FILTER (view_no = 1) AS uv_ct,
        count(*) FILTER (coalesce(last_page_id, '') = '') AS sv_ct, count(*) AS pv_ct,
        coalesce(sum(during_time), 0)::BIGINT AS dur_sum
    FROM (SELECT *, row_number() OVER (PARTITION BY mid, cur_date ORDER BY ts, msg_seq) AS view_no FROM {PAGE_VIEWS})
    GROUP BY ALL"""

DWS_TRAFFIC_HOME_DETAIL_WINDOW = f"""
    SELECT {window("ts", 10)}, count(*) FILTER (page_id = 'home') AS home_uv_ct,
        count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
    FROM (
        SELECT page_id, min(ts) AS ts FROM {PAGE_VIEWS} WHERE page_id IN ('home', 'good_detail')
        GROUP BY mid, cur_date, page_id)
    GROUP BY ALL"""

DWS_USER_LOGIN_WINDOW = f"""
    SELECT {window("ts", 10)}, count(*) FILTER (days_away >= 8) AS back_ct, count(*) AS uu_ct
    FROM (
        SELECT min(ts) AS ts,
            cur_date::DATE - lag(cur_date::DATE) OVER (PARTITION BY uid ORDER BY cur_date) AS days_away
        FROM {LOGINS} GROUP BY uid, cur_date)
    GROUP BY ALL"""

VISIT_SESSIONS = f"""
    WITH once AS (FROM {PAGE_VIEWS} QUALIFY msg_seq = min(msg_seq) OVER (PARTITION BY payload)),
    marked AS (
        SELECT *, coalesce(last_page_id, '') = ''
            OR coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, msg_seq) > 1800000, true) AS starts
        FROM once),
    numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY mid ORDER BY ts, msg_seq) AS session_no FROM marked)
    SELECT first(msg_seq ORDER BY ts, msg_seq) AS first_seq, mid, min(ts) AS start_ts, max(ts) AS end_ts,
        count(*) AS page_count, coalesce(sum(during_time), 0)::BIGINT AS dur_sum,
        first(page_id ORDER BY ts, msg_seq) AS entry_page, last(page_id ORDER BY ts, msg_seq) AS exit_page,
        first(ch ORDER BY ts, msg_seq) AS ch, last(uid ORDER BY ts, msg_seq) FILTER (uid != '') AS uid
    FROM numbered
    GROUP BY mid, session_no"""

LOG_REDELIVERY_DEDUP = f"""
    SELECT msg_seq, append_ms, mid, ts FROM {EVENTS}
    QUALIFY coalesce(
        append_ms - lag(append_ms) OVER (PARTITION BY payload ORDER BY append_ms, msg_seq) >= 10000, true)"""

LATE_PAGE_VIEWS = f"""
    SELECT *, window_end_ms <= high_ts - 3000 AS late_after_wait
    FROM (
        SELECT msg_seq, mid, ts, (ts // 10000 + 1) * 10000 AS window_end_ms,
            max(ts) OVER (ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
        FROM {PAGE_VIEWS})
    WHERE window_end_ms <= high_ts"""

PAGE_FLOW = f"""
    SELECT *, {safe_divide("move_count", "sum(move_count) OVER (PARTITION BY cur_date, from_page)")} AS move_share
    FROM (
        SELECT cur_date, nullif(last_page_id, '') AS from_page, page_id AS to_page, count(*) AS move_count,
            count(DISTINCT mid) AS device_count
        FROM {PAGE_VIEWS} WHERE page_id != '' GROUP BY ALL)"""

APP_VERSION_HEALTH = f"""
    SELECT cur_date, vc, count(*) AS event_count, count(*) FILTER (is_start) AS start_count,
        count(*) FILTER (has_error) AS error_count, count(DISTINCT mid) AS device_count,
        count(DISTINCT mid) FILTER (has_error) AS error_device_count, avg(loading_time) AS avg_loading_ms,
        first(error_code ORDER BY code_count DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error_code
    FROM (SELECT *, count(*) OVER (PARTITION BY cur_date, vc, error_code) AS code_count FROM {EVENTS})
    GROUP BY ALL"""

DISPLAY_CLICK_THROUGH = f"""
    SELECT page_id, pos_id, item AS sku_id, count(*) AS display_count, count(*) FILTER (is_opened) AS opened_count,
        {safe_divide("opened_count", "display_count")} AS open_rate
    FROM (
        SELECT *, EXISTS (
            FROM {PAGE_VIEWS} v
            WHERE v.mid = d.mid AND v.page_id = 'good_detail' AND v.item = d.item
                AND v.ts > d.ts AND v.ts <= d.ts + 60000) AS is_opened
        FROM ({DWD_TRAFFIC_DISPLAY}) d WHERE item_type = 'sku_id' AND item IS NOT NULL)
    GROUP BY page_id, pos_id, item"""

REGISTRATION_RETENTION = f"""
    WITH users AS (
        SELECT {field("id")} AS uid, {format_local_date("min(ts_ms)")} AS register_date
        FROM {select_table_changes("user_info", "source_db = 'shop' AND op = 'c'")} WHERE uid IS NOT NULL GROUP BY uid)
    SELECT register_date, day_no, count(*) AS cohort_size, count(l.uid) AS login_users,
        {safe_divide("login_users", "cohort_size")} AS retention_rate
    FROM (SELECT *, unnest(range(15))::INT AS day_no FROM users) u
    LEFT JOIN (SELECT DISTINCT uid, cur_date FROM {LOGINS}) l
        ON l.uid = u.uid AND cur_date::DATE = register_date::DATE + day_no
    GROUP BY register_date, day_no"""

WAREHOUSE_TRAFFIC_DAILY = f"""
    SELECT cur_date, ch, sum(w.uv_ct)::BIGINT AS uv_ct,
        coalesce(sum(w.uv_ct) FILTER (is_new = '1'), 0)::BIGINT AS new_uv_ct, sum(w.sv_ct)::BIGINT AS sv_ct,
        sum(w.pv_ct)::BIGINT AS pv_ct, sum(w.dur_sum)::BIGINT AS dur_sum,
        {safe_divide("sum(w.pv_ct)", "sum(w.sv_ct)")} AS pages_per_session
    FROM ({DWS_TRAFFIC_VC_CH_AR_IS_NEW_WINDOW}) w
    GROUP BY cur_date, ch"""

EXACT_CHANNEL_VISITORS = f"""
    WITH views AS (SELECT cur_date, ch, mid FROM {PAGE_VIEWS})
    SELECT *, (
        SELECT count(DISTINCT mid) FROM views v
        WHERE v.ch IS NOT DISTINCT FROM d.ch AND d.cur_date::DATE - v.cur_date::DATE BETWEEN 0 AND 6) AS uv_7d
    FROM (SELECT cur_date, ch, count(*) AS pv_ct, count(DISTINCT mid) AS uv_1d FROM views GROUP BY ALL) d"""

SORTED_DWELL_TIMES = f"""
    SELECT cur_date, page_id, list(during_time ORDER BY during_time) AS dwell_times
    FROM {PAGE_VIEWS} WHERE page_id != '' AND during_time >= 0 GROUP BY ALL"""

DEVICE_USER_LINKS = f"SELECT DISTINCT mid, nullif(uid, '') AS uid FROM {EVENTS}"

NEW_VISITOR_CORRECTIONS = f"""
    SELECT cur_date, vc, count(*) AS claim_count, count(*) FILTER (is_new = '0') AS corrected_count,
        count(DISTINCT mid) FILTER (is_new = '0') AS corrected_device_count,
        {safe_divide("corrected_count", "claim_count")} AS corrected_rate
    FROM {EVENTS} WHERE claims_new = '1' GROUP BY cur_date, vc"""
