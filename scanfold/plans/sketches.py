"""Approximate summaries for very large finding tables.

Distinct hosts per CVE use HyperLogLog++ (``approx_count_distinct``), whose state per group is a
few kilobytes however many hosts there are. Percentiles use ``percentile_approx``, whose
summary is bounded by its accuracy. The top CVEs are ranked from counts merged map-side, which
keeps only one row per CVE and task in the shuffle; with at most a few hundred thousand CVE
identifiers this is cheaper than a sketch and exact, so it meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.plans.load import findings_table
from scanfold.plans.reports import with_cve_items
from scanfold.sources.tables import Landing

# Relative standard deviation of the distinct-count sketch: about 1%, well inside a 5% bound.
HOSTS_RSD = 0.01
# Rank accuracy of the percentile summary: 1 / 10,000 of the hosts.
PERCENTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_hosts_per_cve_of(findings: DataFrame, rsd: float = HOSTS_RSD) -> DataFrame:
    items = with_cve_items(findings)
    return items.groupBy(F.col("item").alias("cve")).agg(
        F.greatest(F.approx_count_distinct("host", rsd), F.lit(1)).cast("bigint").alias("hosts")
    )


def approx_hosts_per_cve(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts per CVE identifier (the set of identifiers is exact)."""
    return approx_hosts_per_cve_of(findings_table(Landing(spark, root)))


def top_cves_of(findings: DataFrame, k: int = 20) -> DataFrame:
    counts = with_cve_items(findings).groupBy(F.col("item").alias("cve")).agg(F.count(F.lit(1)).alias("findings"))
    order = [F.col("findings").desc(), F.col("cve").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cve", "findings")


def approx_top_cves(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequently reported CVE identifiers with their finding counts."""
    return top_cves_of(findings_table(Landing(spark, root)), k)


def per_host_quantiles(findings: DataFrame, quantiles=QUANTILES, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    per_host = findings.groupBy("tool", "host").agg(F.count(F.lit(1)).alias("n"))
    agg = per_host.groupBy("tool").agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("p"), F.max("n").alias("top")
    )
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("value")) for i, q in enumerate(quantiles)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("value")))
    return agg.select("tool", F.inline(F.array(*pairs))).select("tool", "q", F.col("value").cast("bigint").alias("value"))


def findings_per_host_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles (0.5, 0.9, 0.99) and the exact maximum of findings per host, per tool."""
    return per_host_quantiles(findings_table(Landing(spark, root)))
