"""Host groups, approximate summaries and the risk model against exact or held-out checks."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from scanfold.plans import graph, load, model, reports, sketches
from scanfold.plans.history import exempted_findings, without_exempted
from scanfold.sources.tables import Landing

from tests.conftest import data_root


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for host, item in pairs:
        find(host)
        if item in by_item:
            a, b = find(host), find(by_item[item])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_item[item] = host
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    return {h: (min(members), len(members)) for members in groups.values() for h in members}


def test_host_groups_match_union_find(spark):
    findings = load.findings_load(spark, data_root("sf0.01"))
    pairs = [tuple(r) for r in graph.host_item_edges(findings).collect()]
    got = {r.host: (r.group_host, r.group_size) for r in graph.shared_cve_host_groups(spark, data_root("sf0.01")).collect()}
    assert got == union_find(pairs)


def test_host_groups_on_a_chain(spark):
    # A chain a-b-c-d linked through three items needs several rounds to converge.
    edges = spark.createDataFrame([("d", "x"), ("c", "x"), ("c", "y"), ("b", "y"), ("b", "z"), ("a", "z"), ("e", "w")], "host string, item string")
    got = {r.host: (r.group_host, r.group_size) for r in graph.host_groups(edges, spark).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_approx_hosts_within_bound(spark):
    root = data_root("sf0.01")
    exact = {r.cve: r.hosts for r in reports.cve_host_spread(spark, root).collect()}
    approx = {r.cve: r.hosts for r in sketches.approx_hosts_per_cve(spark, root).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert close >= 0.95 * len(exact)
    assert min(approx.values()) >= 1


def test_top_cves_bounds(spark):
    root = data_root("sf0.01")
    exact = {r.cve: r.findings for r in reports.cve_host_spread(spark, root).collect()}
    top = sketches.approx_top_cves(spark, root, k=20).collect()
    total = sum(exact.values())
    ck = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.findings - exact[r.cve]) <= 0.001 * total
        assert exact[r.cve] >= ck - 0.001 * total
    returned = {r.cve for r in top}
    assert all(c in returned for c, n in exact.items() if n > ck + 0.001 * total)


def test_quantiles_rank_bound(spark):
    root = data_root("sf0.01")
    per_host = load.findings_load(spark, root).groupBy("tool", "host").count().collect()
    counts = {}
    for r in per_host:
        counts.setdefault(r.tool, []).append(r["count"])
    for r in sketches.findings_per_host_quantiles(spark, root).collect():
        values = sorted(counts[r.tool])
        n = len(values)
        if r.q == 1.0:
            assert r.value == values[-1]
            continue
        ranks = [i for i, v in enumerate(values, 1) if v == r.value]
        assert ranks, (r.tool, r.q)
        target = r.q * n
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_risk_model_learns_a_signal(spark):
    # Made-up records whose words decide the level, so a working model must find it.
    words = {"CRITICAL": "rce takeover", "HIGH": "injection bypass", "MEDIUM": "disclosure header", "LOW": "banner version"}
    rows = [(f"r{i}", f"{words[level]} item{i % 7}", level) for i in range(400) for level in [list(words)[i % 4]]]
    records = spark.createDataFrame(rows, "record string, text string, label string")
    train, test = records.randomSplit([0.75, 0.25], seed=3)
    scored = model.predict_risk(model.fit_risk_model(train), test.withColumnRenamed("label", "truth")).collect()
    assert sum(r.truth == r.predicted_risk for r in scored) / len(scored) >= 0.95


def test_risk_model_held_out_on_landed_records(spark):
    records = model.risk_records(Landing(spark, data_root("sf0.1"))).where(F.col("label").isNotNull())
    train, test = records.randomSplit([0.8, 0.2], seed=7)
    scored = model.predict_risk(model.fit_risk_model(train), test.withColumnRenamed("label", "truth"))
    rows = scored.select("truth", "predicted_risk", "probability").collect()
    accuracy = sum(r.truth == r.predicted_risk for r in rows) / len(rows)
    majority = max(Counter(r.truth for r in rows).values()) / len(rows)
    # The landed texts carry little signal about the level; the model must not do worse than
    # always answering the most common level, beyond sampling noise.
    assert accuracy >= majority - 0.03
    assert all(0.25 <= r.probability <= 1.0 for r in rows)


def test_exemptions(spark):
    day = lambda n: dt.datetime(2026, 5, n)
    found = [("a", "CVE-2024-0001", "covered"), ("a", "CVE-2024-0001,CVE-2024-0002", "half"), ("a", "", "none"), ("b", "CVE-2024-0001", "expired"), ("b", "CVE-2024-0001", "expired")]
    rules = [("a", "CVE-2024-0001", None), ("a", "CVE-2024-0001", day(1)), ("a", "CVE-2024-0002", day(2)), ("b", "CVE-2024-0001", day(3)), ("b", "CVE-2024-0001", day(4)), (None, None, None)]
    findings = spark.createDataFrame(found, "host string, cve string, name string")
    exemptions = spark.createDataFrame(rules, "host string, cve string, until timestamp")
    got = without_exempted(findings, exemptions, F.lit(day(10))).select("name", "expired_at").collect()
    assert sorted(map(tuple, got), key=str) == [("expired", day(4)), ("expired", day(4)), ("half", day(2)), ("none", None)]


def test_no_exemptions_change_nothing(spark):
    root = data_root("sf0.001")
    findings = load.findings_load(spark, root)
    none = spark.createDataFrame([], "host string, cve string, until timestamp")
    assert without_exempted(findings, none, F.current_timestamp()).count() == findings.count()
    assert exempted_findings(spark, root).columns == [*findings.columns, "expired_at"]
