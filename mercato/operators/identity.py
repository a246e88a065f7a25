"""Link customer keys that belong to one person (connected components).

Nodes are the distinct non-empty contact values (phone, e-mail, member code,
compared as text). Every paid order links all of its values. Components are
found by min-label propagation with pointer jumping: each node repeatedly takes
the smallest label among itself, its neighbours and its label's label until no
label changes. Every round is two joins plus a partially aggregated group-by;
the labels are checkpointed each round so lineage stays short and a lost
executor only repeats one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.shop_orders import IDENTITY_FIELDS
from mercato.functions.text import non_empty
from mercato.session import shared_dir

log = logging.getLogger("mercato")


def order_edges(paid: DataFrame) -> DataFrame:
    """Undirected node pairs (src, dst): each value of an order linked to the order's smallest value."""
    values = F.filter(F.array(*[non_empty(F.col(f)) for f in IDENTITY_FIELDS]), lambda v: v.isNotNull())
    nodes = paid.select(F.array_distinct(values).alias("vals")).where(F.size("vals") > 0)
    hub = nodes.select(F.explode("vals").alias("src"), F.array_min("vals").alias("dst"))
    both = hub.unionByName(hub.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    Each round a node takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping), which halves
    long chains of labels every round. Labels only ever decrease and always
    name a node of the same component, so the fixpoint is the component's
    smallest node.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")) \
        .withColumnRenamed("src", "node").checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        offered = edges.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("offer")
        )
        stepped = labels.join(offered.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("step"),
            F.col("label").alias("old"),
        )
        hop = labels.select(F.col("node").alias("step"), F.col("label").alias("hop"))
        updated = (
            stepped.join(hop, "step", "left")
            .select("node", F.least(F.col("step"), F.coalesce(F.col("hop"), F.col("step"))).alias("new"), "old")
            .checkpoint(eager=True)
        )
        if updated.where(F.col("new") != F.col("old")).limit(1).count() == 0:
            log.info("identity components converged after %d rounds", rounds)
            return updated.select("node", F.col("new").alias("label"))
        labels = updated.select("node", F.col("new").alias("label"))


def link_identities(paid: DataFrame, summary: DataFrame) -> DataFrame:
    """Per cust_key: person_key (smallest cust_key of its component) and person_size."""
    labels = component_labels(order_edges(paid))
    keys = summary.select("cust_key").join(
        labels.withColumnRenamed("node", "cust_key"), "cust_key", "left"
    ).withColumn("label", F.coalesce("label", "cust_key"))
    people = keys.groupBy("label").agg(
        F.min("cust_key").alias("person_key"), F.count(F.lit(1)).alias("person_size")
    )
    return keys.join(people, "label").select("cust_key", "person_key", "person_size")
