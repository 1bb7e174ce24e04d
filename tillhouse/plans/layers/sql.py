"""DuckDB reference queries that compute the expected output of the multi-layer jobs from the raw inputs."""

from tillhouse.plans.search.sql import DWS_TRAFFIC_KEYWORD_WINDOW
from tillhouse.plans.trade import sql as trade
from tillhouse.plans.traffic import sql as traffic
from tillhouse.sources.sql import lookup_cell, sum_money, format_local_date

_SUMMARIES = {
    "dws_traffic_keyword_window": DWS_TRAFFIC_KEYWORD_WINDOW,
    "dws_traffic_vc_ch_ar_is_new_window": traffic.DWS_TRAFFIC_VC_CH_AR_IS_NEW_WINDOW,
    "dws_traffic_home_detail_window": traffic.DWS_TRAFFIC_HOME_DETAIL_WINDOW,
    "dws_user_login_window": traffic.DWS_USER_LOGIN_WINDOW,
    "dws_trade_cart_add_uu_window": trade.DWS_TRADE_CART_ADD_UU_WINDOW,
}
_MEASURES = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS summary_name, *
        FROM (UNPIVOT ({query}) ON COLUMNS('_(?:ct|count|sum)$') INTO NAME measure VALUE measure_value)"""
    for name, query in _SUMMARIES.items()
)

WAREHOUSE_SUMMARIES_FROM_FACTS = f"""
    SELECT summary_name, stt, edt, cur_date, keyword, vc, ch, ar, is_new, measure, measure_value FROM ({_MEASURES})"""

WAREHOUSE_PRODUCT_DAILY = f"""
    SELECT cur_date, sku_id, {lookup_cell("dim_sku_info", "sku_id", "sku_name")} AS sku_name, * EXCLUDE (cur_date, sku_id)
    FROM (
        SELECT {format_local_date("ts_ms")} AS cur_date, sku_id, count(shown) AS display_count, count(mid) AS view_count,
            count(DISTINCT mid) AS viewer_count, coalesce(sum(added), 0)::BIGINT AS cart_num,
            count(DISTINCT order_id) AS order_count, coalesce(sum(sku_num), 0)::BIGINT AS order_num,
            {sum_money("split_total_amount")} AS order_amount, {sum_money("split_payment_amount")} AS paid_amount,
            {sum_money("refunded")} AS refund_amount
        FROM (
            SELECT ts AS ts_ms, item AS sku_id, true AS shown
            FROM ({traffic.DWD_TRAFFIC_DISPLAY}) WHERE item_type = 'sku_id'
            UNION ALL BY NAME
            SELECT ts AS ts_ms, item AS sku_id, mid
            FROM ({traffic.DWD_TRAFFIC_PAGE}) WHERE item_type = 'sku_id' AND page_id = 'good_detail'
            UNION ALL BY NAME
            SELECT ts_ms, sku_id, sku_num AS added FROM ({trade.DWD_TRADE_CART_ADD})
            UNION ALL BY NAME
            SELECT ts_ms, sku_id, order_id, sku_num, split_total_amount FROM ({trade.DWD_TRADE_ORDER_DETAIL})
            UNION ALL BY NAME
            SELECT ts_ms, sku_id, split_payment_amount FROM ({trade.DWD_TRADE_ORDER_PAYMENT_SUCCESS})
            UNION ALL BY NAME
            SELECT ts_ms, sku_id, refund_amount AS refunded FROM ({trade.DWD_TRADE_ORDER_REFUND}))
        WHERE ts_ms IS NOT NULL AND sku_id != ''
        GROUP BY ALL)"""
