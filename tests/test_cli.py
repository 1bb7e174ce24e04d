"""Tests for the command-line interface."""

from collections import Counter

import pytest

from tests.comparing import JOBS, count_rows
from tests.inputs import SECOND, change, event
from tillhouse.cli import main
from tillhouse.streaming.tables import SnapshotTable


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_job_parameters_are_exposed_as_cli_options(spark, shop, tmp_path):
    for arrival in (0, 5 * SECOND):
        shop.send("topic_log", event("phone", 0), arrival=arrival)
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "log_redelivery_dedup",
            "--source",
            shop.source,
            "--memory-ms",
            "5000",
            "--save",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 2


def test_output_table_can_be_shown_and_published(spark, shop, tmp_path, capsys):
    shop.send("topic_db", change("cart_info", "c", 0, {"id": 1, "sku_name": "teapot"}))
    main(
        [
            "run",
            "cart_lake_merge",
            "--source",
            shop.source,
            "--output",
            shop.output,
            "--rows",
            "0",
        ]
    )
    table_path = f"{shop.output}/dwd_trade_cart_lake"
    sink_path = str(tmp_path / "sink")

    main(["show", table_path, "--where", "ds = '20250301'"])
    assert "teapot" in capsys.readouterr().out

    main(
        [
            "publish",
            table_path,
            "--format",
            "json",
            "--option",
            "path",
            sink_path,
            "--checkpoint",
            str(tmp_path / "sent"),
        ]
    )
    assert count_rows(spark.read.json(sink_path), "id", "sku_name") == Counter(
        [(1, "teapot")]
    )
    assert "set_at" not in spark.read.json(sink_path).columns


def test_superseded_lists_only_segments_not_needed_for_replay(spark, tmp_path, capsys):
    table = SnapshotTable(spark, str(tmp_path))
    for version in (1, 2, 3):
        table.replace(version, spark.range(version, numPartitions=1))
    main(["superseded", table.path])
    assert capsys.readouterr().out.split() == [f"{table.path}/segment=0000000001"]


def test_periodic_run_requires_output_option(shop):
    with pytest.raises(SystemExit, match="--output"):
        main(["run", "dim_load", "--source", shop.source, "--every", "5"])
