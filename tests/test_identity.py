"""Tests for identity resolution: each visitor is a connected component of the device-user graph."""

from collections import Counter

import pytest

from tests.comparing import find_connected_components, count_rows, fetch_sql_rows
from tillhouse.plans.traffic.identity import visitor_identity_graph
from tillhouse.plans.traffic.sql import DEVICE_USER_LINKS


@pytest.mark.parametrize("shop_name", ["sample", "odd_source"])
def test_visitors_match_reference_connected_components(spark, request, shop_name):
    source = request.getfixturevalue(shop_name)
    edges = []
    for row in fetch_sql_rows(DEVICE_USER_LINKS, source):
        device = ("device", row["mid"])
        edges.append((device, ("user", row["uid"]) if row["uid"] else device))

    expected = []
    for nodes in find_connected_components(edges):
        devices = [node_id for node_type, node_id in nodes if node_type == "device"]
        expected += [
            (*node, min(devices), len(devices), len(nodes) - len(devices))
            for node in nodes
        ]
    assert count_rows(visitor_identity_graph(spark, source)) == Counter(expected)
