"""Identity resolution: map devices and user accounts to visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import null_if_empty
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.session import materialize
from tillhouse.sources.events import events
from tillhouse.sources.tables import read_topic


def visitor_identity_graph(spark: SparkSession, source: str) -> DataFrame:
    """Group devices and users into visitors, the connected components of the sign-in graph.

    Returns one row per device and one per user. The visitor id is the smallest device id in the component.
    """
    log_events = events(read_topic(spark, source, "topic_log"), "uid")
    pairs = materialize(
        log_events.select("mid", null_if_empty("uid").alias("uid")).distinct(),
        "sign-ins",
    )
    sign_ins = pairs.filter("uid IS NOT NULL")

    # Represent each user by their smallest device id, which gives a much smaller, device-only graph.
    users = sign_ins.groupBy("uid").agg(F.min("mid").alias("node"))
    roots = find_component_roots(
        join_lookup(sign_ins, users, ["uid"], "inner").select("mid", "node")
    )

    devices = pairs.selectExpr(
        "'device' AS node_kind", "mid AS node_id", "mid AS node"
    ).distinct()
    nodes = devices.unionByName(
        users.selectExpr("'user' AS node_kind", "uid AS node_id", "node")
    )
    members = join_lookup(nodes, roots, ["node"], "left").withColumn(
        "visitor_id", F.coalesce("root", "node")
    )
    component_sizes = members.groupBy("visitor_id").agg(
        *(
            F.count_if(F.col("node_kind") == kind).alias(f"{kind}_count")
            for kind in ("device", "user")
        )
    )
    members_with_counts = join_lookup(members, component_sizes, ["visitor_id"], "inner")
    return members_with_counts.select(
        "node_kind", "node_id", "visitor_id", "device_count", "user_count"
    )
