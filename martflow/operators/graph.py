"""Connected components of brand ids and brand names.

Each raw sales row carrying both a brand id and a brand name links the two.
Components are found by minimum-label propagation on DataFrames: every node
repeatedly takes the smallest label among itself and its neighbours, then the
label of the node so named, which carries labels along a chain in ever longer
steps, until no label changes. Each round is a few shuffles over the (small) edge and label
tables; labels are checkpointed every round to the cluster's checkpoint
folder, so lineage stays short and a lost executor recomputes one round, not
the whole loop.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import brand_key
from martflow.sources.tables import materialize

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the least node of its component.

    ``edges`` has string columns ``src`` and ``dst``; returns (node, component).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct())
    labels = materialize(both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for round_no in itertools.count():
        offered = both.join(labels, both["dst"] == labels["node"]).select(F.col("src").alias("node"), "label")
        least = materialize(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        further = least.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        new = materialize(least.join(further, "label").select("node", F.least("label", "_next").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = new
        log.info("components round %d: %d labels changed", round_no, changed)
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def brand_identity_components(raw: DataFrame) -> DataFrame:
    """(kind, node, group): each brand id and folded brand name with its group,
    the smallest brand name of its component (a lone id: its decimal text)."""
    # distinct (id, spelling) pairs are few; materialise them once, the graph,
    # its nodes and the final join all read them
    pairs = materialize(
        raw.groupBy("ID_MARCA", "MARCA").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("brand_key", brand_key("MARCA"))
    )
    ids = pairs.where(F.col("ID_MARCA").isNotNull()).select(F.lit("id").alias("kind"), F.col("ID_MARCA").cast("string").alias("node"))
    names = pairs.where(F.col("brand_key").isNotNull()).select(F.lit("name").alias("kind"), F.col("brand_key").alias("node"))
    nodes = ids.unionByName(names).distinct()
    tagged = F.concat(F.col("kind"), F.lit(":"), F.col("node"))
    links = pairs.where(F.col("ID_MARCA").isNotNull() & F.col("brand_key").isNotNull()).select(
        F.concat(F.lit("id:"), F.col("ID_MARCA").cast("string")).alias("src"),
        F.concat(F.lit("name:"), F.col("brand_key")).alias("dst"),
    ).distinct()
    comps = connected_components(links)
    with_comp = nodes.withColumn("_tag", tagged).join(comps, F.col("_tag") == comps["node"], "left").select(
        "kind", nodes["node"].alias("node"), F.coalesce("component", "_tag").alias("component")
    )
    group_name = with_comp.where(F.col("kind") == "name").groupBy("component").agg(F.min("node").alias("_g"))
    out = with_comp.join(group_name, "component", "left")
    return out.select("kind", "node", F.coalesce("_g", "node").alias("group"))
