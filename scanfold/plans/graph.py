"""Groups of hosts linked through shared critical or high CVEs (connected components).

Hosts and CVE items form a bipartite graph. Each host starts with its own name as label; every
round, each CVE takes the smallest label of its hosts, each host the smallest label of its CVEs,
and then each host jumps to its label's own label (a shortcut that shortens label chains
geometrically), until no label changes. Labels only ever decrease and stay within a component,
so the result is the smallest host of each component. Both steps are grouped minimums with map-side partial
aggregation, so a CVE shared by a third of all hosts is reduced before the shuffle. Each round's
labels are checkpointed to the shared checkpoint folder, which cuts the lineage and lets a lost
executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.plans.load import findings_table
from scanfold.plans.reports import with_cve_items
from scanfold.session import shared_dir
from scanfold.sources.tables import Landing


def host_item_edges(findings: DataFrame) -> DataFrame:
    """Distinct ``(host, item)`` pairs of CRITICAL and HIGH findings."""
    severe = findings.where(F.col("risk").isin("CRITICAL", "HIGH"))
    return with_cve_items(severe).select("host", "item").distinct()


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """``(host, label)``: the smallest host (by code point) of each host's component."""
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("host").distinct().withColumn("label", F.col("host")).checkpoint()
    while True:
        item_labels = edges.join(labels, "host").groupBy("item").agg(F.min("label").alias("label"))
        candidate = edges.join(item_labels, "item").groupBy("host").agg(F.min("label").alias("new_label"))
        hooked = labels.join(candidate, "host", "left").select(
            "host", F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label"))).alias("label"), F.col("label").alias("old")
        )
        parents = hooked.select(F.col("host").alias("label"), F.col("label").alias("parent_label"))
        updated = (
            hooked.join(parents, "label", "left")
            .select("host", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"), "old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("host", "label")
        if changed == 0:
            return labels


def host_groups(edges: DataFrame, spark: SparkSession) -> DataFrame:
    labels = connected_components(edges, spark)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("host", F.col("label").alias("group_host"), "group_size")


def shared_cve_host_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each host linked to others through shared critical or high CVEs, with its group and size."""
    return host_groups(host_item_edges(findings_table(Landing(spark, root))), spark)
