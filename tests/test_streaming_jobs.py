"""Test that streaming job results are independent of micro-batch boundaries and restarts."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import JOBS, SQL_STATEMENTS, assert_same_rows, run_sql
from tests.inputs import write_inputs

pytestmark = pytest.mark.side_by_side

STREAM_INPUTS = ("topic_log", "topic_db", "config_changes", "ods_user_behavior_log")

ORDER_INDEPENDENT_JOBS = [
    "ods_cdc_relay",
    "cdc_current_rows",
    "dwd_base_db",
    "dim_load",
    "dwd_base_log",
    "dws_traffic_vc_ch_ar_is_new_window",
    "dws_traffic_home_detail_window",
    "dws_traffic_keyword_window",
    "dws_user_login_window",
    "visit_sessions",
    "dwd_trade_cart_add",
    "dwd_trade_cart_add_latest",
    "dws_trade_cart_add_uu_window",
    "cart_lake_merge",
    "dwd_trade_order_detail",
    "order_detail_bounded_join",
    "dwd_trade_order_cancel",
    "dwd_trade_order_payment_success",
    "payment_order_interval_join",
    "unpaid_order_timeouts",
    "dwd_trade_order_refund",
    "dwd_trade_refund_payment_success",
    "dws_trade_sku_order_window",
    "dws_trade_province_order_window",
    "running_daily_order_amount",
    "warehouse_trade_daily",
    "dwd_interaction_comment_info",
    "comment_order_fact",
    "comment_moderation",
    "profile_incremental_refresh",
    "buyer_lifetime_totals",
    "warehouse_summaries_from_facts",
]
ORDER_DEPENDENT_JOBS = [
    "order_detail_retract",
    "order_detail_timed_dedup",
    "order_detail_expiring_join",
    "log_redelivery_dedup",
]


def split_into_batches(inputs, job_name, weights):
    """Yield the stream inputs in batches sized by `weights`. The first batch also includes the static inputs."""
    boundaries = [0, *itertools.accumulate(weights)]
    streams = {stream: list(inputs[stream]) for stream in STREAM_INPUTS}
    if job_name in ORDER_INDEPENDENT_JOBS:
        for rows in streams.values():
            random.Random(0).shuffle(rows)
    for start, end in itertools.pairwise(boundaries):
        batch = {
            stream: rows[
                len(rows) * start // boundaries[-1] : len(rows) * end // boundaries[-1]
            ]
            for stream, rows in streams.items()
        }
        yield {**inputs, **batch} if start == 0 else batch


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS)
def test_each_incremental_run_matches_reference_sql(
    spark, odd_inputs, tmp_path_factory, name
):
    base_dir = tmp_path_factory.mktemp(name)
    for batch in split_into_batches(odd_inputs, name, [10, 50, 1, 39]):
        source = write_inputs(base_dir / "source", **batch)
        result_df = JOBS[name](spark, source, str(base_dir / "warehouse"))
        assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], source))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS
        if name != "ods_cdc_relay"
    ],
)
def test_partially_failed_batch_is_applied_exactly_once(
    spark, odd_inputs, tmp_path_factory, failing_warehouses, name
):
    base_dir = tmp_path_factory.mktemp(name)
    output = str(base_dir / "warehouse")
    first_batch, second_batch = split_into_batches(odd_inputs, name, [1, 1])
    JOBS[name](spark, write_inputs(base_dir / "source", **first_batch), output)

    source = write_inputs(base_dir / "source", **second_batch)
    failing_warehouses.add(output)
    for failure_count in range(20):
        try:
            result_df = JOBS[name](spark, source, output)
        except StreamingQueryException as error:
            assert "power cut" in str(error)
        else:
            assert failure_count > 0
            return assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], source))
    pytest.fail("the job makes no progress from one attempt to the next")
