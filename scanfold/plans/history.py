"""Time-aware reports: latest scans, changes between scans, deadlines, trends and arrival lags.

A report file's scan time is the ``scanned_at`` of its earliest upload, or that upload's arrival
time when the scanner did not say. Per-host sequences are windows over *files* (one row per file
and host), never over finding rows, so a host holding a large share of all findings does not put
those findings in one task. Day and week boundaries are computed in UTC from epoch values, so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.functions.levels import level_of_rank, risk_rank, status_of_severity, status_severity
from scanfold.plans.load import compliance_table, findings_table
from scanfold.plans.reports import count_if, with_cve_items
from scanfold.schemas import RISK_LEVELS, VULNERABILITY_TOOLS
from scanfold.session import run_dir, shared_dir
from scanfold.sinks import read_stored, store
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import route, upload_quarantine

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def file_scan_times(uploads: DataFrame) -> DataFrame:
    """``(source_file, scanned_at)``: the scan time of each file's earliest upload, else its arrival."""
    return uploads.groupBy("source_file").agg(
        F.min_by(F.coalesce(F.col("scanned_at"), F.col("uploaded_at")), F.col("upload_id")).alias("scanned_at")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: Column) -> Column:
    """The Monday (UTC) that starts the calendar week holding ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0 (1970-01-01) was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def with_scan_time(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    return rows.join(file_scan_times(uploads), "source_file", "left")


# ---------------------------------------------------------------- latest scan per host


def latest_files(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the file with the greatest scan time, ties broken by the greater file name."""
    files = rows.select(*keys, "source_file", "scanned_at").distinct()
    best = files.groupBy(*keys).agg(F.max(F.struct("scanned_at", "source_file")).alias("best"))
    return best.select(*keys, F.col("best.source_file").alias("source_file"))


def current_rows(rows: DataFrame) -> DataFrame:
    """The findings or checks (with ``scanned_at``) of each host's latest file per tool."""
    return rows.join(latest_files(rows, ["tool", "host"]), ["tool", "host", "source_file"])


def latest_findings_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Each host's current findings per tool: those of the most recent file that covers the host."""
    land = Landing(spark, root)
    return current_rows(with_scan_time(findings_table(land), land.uploads)).select(
        "tool", "host", "source_file", "scanned_at", "cve", "risk", "port", "name"
    )


def host_overview_of(findings: DataFrame, checks: DataFrame) -> DataFrame:
    """Each host's current findings by risk and current checks by status, with its last scan.

    Both tables have ``scanned_at``, the scan time of each row's file.
    """
    levels = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "PASSED", "FAILED", "WARNING"]
    current = current_rows(findings).select("host", F.col("risk").alias("level")).unionByName(
        current_rows(checks).select("host", F.col("status").alias("level"))
    )
    counts = current.groupBy("host").agg(*[count_if(F.col("level") == level).alias(level.lower()) for level in levels])
    seen = findings.select("host", "scanned_at").unionByName(checks.select("host", "scanned_at"))
    return counts.join(seen.groupBy("host").agg(F.max("scanned_at").alias("last_scan")), "host")


def host_overview(spark: SparkSession, root: str) -> DataFrame:
    """Store the findings and checks of a landing folder, and give the overview of every host from there."""
    land = Landing(spark, root)
    folder = run_dir(spark, "host-overview")
    store(with_scan_time(findings_table(land), land.uploads), f"{folder}/findings")
    store(with_scan_time(compliance_table(land), land.uploads), f"{folder}/checks")
    return host_overview_of(read_stored(spark, f"{folder}/findings"), read_stored(spark, f"{folder}/checks"))


def previous_in_sequence(files: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Each row of ``files`` with the ``carry`` values of the previous row in (scan time, file) order.

    A two-level scan: a window over one UTC day of one key's files gives the previous row within
    the day; the last row of each day, from a grouped maximum, followed by a window over the
    days of the key, gives the previous row for a day's first file. No window holds more than
    one day of files or the list of days, however many files cover one host.
    """
    day = utc_date(F.col("scanned_at")).alias("_day")
    rows = files.select("*", day)
    order = F.struct("scanned_at", "source_file", *carry)
    local = rows.withColumn("_prev", F.lag(order).over(Window.partitionBy(*keys, "_day").orderBy("scanned_at", "source_file")))
    last = rows.groupBy(*keys, "_day").agg(F.max(order).alias("_last"))
    days = last.select(*keys, "_day", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("_day_prev"))
    joined = local.join(days, [*keys, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_day_prev"))
    return joined.select(*files.columns, *[prev[c].alias(f"previous_{c}") for c in ["source_file", *carry]])


def file_sequence(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, each file with the previous file in (scan time, file name) order."""
    files = rows.select(*keys, "source_file", "scanned_at").distinct()
    return previous_in_sequence(files, keys, []).withColumnRenamed("previous_source_file", "previous_file")


def finding_changes_between_scans(spark: SparkSession, root: str) -> DataFrame:
    """New and resolved findings of each host between consecutive files of the same tool."""
    land = Landing(spark, root)
    keys = ["tool", "host"]
    ident = ["cve", "name", "port"]
    rows = with_scan_time(findings_table(land), land.uploads)
    # The identities of each file are used four times below; checkpointing them to the shared
    # folder computes the load once and lets a lost executor resume from the stored table.
    shared_dir(spark)
    ids = rows.select(*keys, "source_file", "scanned_at", *ident).distinct().checkpoint()
    seq = file_sequence(ids, keys).where(F.col("previous_file").isNotNull()).select(*keys, "source_file", "previous_file")
    ids = ids.drop("scanned_at")
    current = ids.join(seq, [*keys, "source_file"])
    previous_ids = ids.withColumnRenamed("source_file", "previous_file")
    new = current.join(previous_ids, [*keys, "previous_file", *ident], "left_anti").withColumn("change", F.lit("new"))
    carried = seq.join(previous_ids, [*keys, "previous_file"])
    resolved = carried.join(ids, [*keys, "source_file", *ident], "left_anti").withColumn("change", F.lit("resolved"))
    cols = [*keys, "source_file", "previous_file", "change", *ident]
    return new.select(*cols).unionByName(resolved.select(*cols))


def findings_in_files(rows: DataFrame) -> DataFrame:
    """Each finding (tool, host, CVE, name, port) once for each file, with its highest ``rank`` there; checkpointed, as it is read often."""
    shared_dir(rows.sparkSession)
    keys = ["tool", "host", "source_file", "scanned_at", "cve", "name", "port"]
    return rows.groupBy(*keys).agg(F.min(risk_rank("risk")).alias("rank")).checkpoint()


def finding_periods(found: DataFrame) -> DataFrame:
    """``tool, rank, opened_at, fixed_at`` of every period in which a finding was open; ``fixed_at`` is null if it still is.

    ``found`` is what ``findings_in_files`` gives. A finding is open from a file that reports it, where the file before
    did not, until the next file for the host that lacks it. If it returns, it counts anew. Its rank is that of the file
    that opens it.
    """
    keys, ident = ["tool", "host"], ["cve", "name", "port"]
    sequence = file_sequence(found, keys)
    following = sequence.where("previous_file IS NOT NULL").select(
        *keys, F.col("previous_file").alias("source_file"), F.col("source_file").alias("next_file"), F.col("scanned_at").alias("next_at")
    )
    files = sequence.drop("scanned_at").join(following, [*keys, "source_file"], "left")
    by_file = Window.partitionBy(*keys, *ident).orderBy("scanned_at", "source_file")
    marked = found.join(files, [*keys, "source_file"]).withColumns({
        "opens": ~F.lag("source_file").over(by_file).eqNullSafe(F.col("previous_file")) | F.col("previous_file").isNull(),
        "fixed_at": F.when(~F.lead("source_file").over(by_file).eqNullSafe(F.col("next_file")), F.col("next_at")),
    })
    end = F.first("fixed_at", ignorenulls=True).over(by_file.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return marked.withColumn("end", end).where("opens").select("tool", "rank", F.col("scanned_at").alias("opened_at"), F.col("end").alias("fixed_at"))


def fix_times_of(rows: DataFrame) -> DataFrame:
    """Per tool and risk, how many findings were fixed or are open, and the days until they were fixed; see ``finding_periods``.

    ``rows`` are findings with ``scanned_at``.
    """
    days = (F.unix_micros("fixed_at") - F.unix_micros("opened_at")) / F.lit(float(MICROS_PER_DAY))
    return finding_periods(findings_in_files(rows)).groupBy("tool", level_of_rank("rank").alias("risk")).agg(
        F.count("fixed_at").alias("fixed"), count_if(F.col("fixed_at").isNull()).alias("open"),
        F.avg(days).alias("mean_days"), F.max(days).alias("max_days"),
    )


def fix_time_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """How long findings stay open until a later scan no longer reports them, per tool and risk."""
    land = Landing(spark, root)
    return fix_times_of(with_scan_time(findings_table(land), land.uploads))


# ---------------------------------------------------------------- deadlines and gates

# Days allowed to fix a finding by risk level; LOW waits for regular maintenance (no date).
FIX_DAYS = {"CRITICAL": 0, "HIGH": 7, "MEDIUM": 30}


def due_date(risk: Column, found_at: Column) -> Column:
    """When a finding must be fixed: whole days of 24 hours later, whatever the session's time zone."""
    out = F.lit(None).cast("timestamp")
    for level, days in FIX_DAYS.items():
        out = F.when(risk == F.lit(level), F.timestamp_add("HOUR", F.lit(24 * days), found_at)).otherwise(out)
    return out


def backlog_of(rows: DataFrame) -> DataFrame:
    """Findings opened and fixed on every UTC day, and those open and overdue at its end, for every risk.

    ``rows`` are findings with ``scanned_at``; the days go from the first scan to the last. Each period of
    ``finding_periods`` adds to the day on which it opens, is due or is fixed, and sums over the days give the rest.
    """
    found = findings_in_files(rows)
    periods = finding_periods(found).withColumn("risk", level_of_rank("rank")).withColumns({
        "opened_on": utc_date(F.col("opened_at")), "fixed_on": utc_date(F.col("fixed_at")),
        "due_on": utc_date(due_date(F.col("risk"), F.col("opened_at"))),
    })
    # A finding fixed on the day when it was due is not overdue at the day's end.
    late = F.col("due_on").isNotNull() & F.coalesce(F.col("due_on") < F.col("fixed_on"), F.lit(True))
    kinds = {"opened": F.col("opened_on"), "fixed": F.col("fixed_on"), "late": F.when(late, F.col("due_on")), "late_fixed": F.when(late, F.col("fixed_on"))}
    events = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), day.alias("day")) for kind, day in kinds.items()]))
    counts = periods.select("risk", events.alias("e")).where("e.day IS NOT NULL").groupBy("e.day", "risk").agg(
        *[count_if(F.col("e.kind") == kind).alias(kind) for kind in kinds]
    )
    span = found.agg(F.min("scanned_at").alias("first"), F.max("scanned_at").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence(utc_date(F.col("first")), utc_date(F.col("last")))).alias("day"))
    every = days.select("day", F.explode(F.array(*map(F.lit, RISK_LEVELS))).alias("risk"))
    # One row a day and risk is left, so each risk's days fit one task.
    so_far = Window.partitionBy("risk").orderBy("day")
    filled = every.join(counts, ["day", "risk"], "left").fillna(0, list(kinds))
    return filled.select(
        "day", "risk", "opened", "fixed",
        F.sum(F.col("opened") - F.col("fixed")).over(so_far).alias("open"),
        F.sum(F.col("late") - F.col("late_fixed")).over(so_far).alias("overdue"),
    )


def open_findings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The backlog of open and overdue findings at the end of every day, per risk."""
    land = Landing(spark, root)
    return backlog_of(with_scan_time(findings_table(land), land.uploads))


def remediation_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Fix deadline of every finding from its risk, and whether it had passed by the last upload."""
    land = Landing(spark, root)
    rows = with_scan_time(findings_table(land), land.uploads).withColumnRenamed("scanned_at", "found_at")
    last_upload = land.uploads.select(F.max("uploaded_at")).scalar()
    due = due_date(F.col("risk"), F.col("found_at"))
    return rows.select(
        "tool", "source_file", "host", "cve", "name", "port", "risk", "found_at",
        due.alias("due_at"),
        F.coalesce(due < last_upload, F.lit(False)).alias("overdue_at_end"),
    )


def gate_counts(findings: DataFrame) -> DataFrame:
    r = F.col("risk")
    return findings.groupBy("source_file").agg(
        count_if(r == "CRITICAL").alias("critical"),
        count_if(r == "HIGH").alias("high"),
        count_if(r == "MEDIUM").alias("medium"),
        count_if(r == "LOW").alias("low"),
    )


def verdict(critical: Column, high: Column, medium: Column, low: Column) -> Column:
    return F.when(critical + high > 0, F.lit("block")).when(medium + low > 0, F.lit("warn")).otherwise(F.lit("pass"))


def gated_files(land: Landing) -> DataFrame:
    """``(source_file, tool)`` of accepted, non-quarantined vulnerability uploads, once per file."""
    uploads = land.uploads
    refused = upload_quarantine(uploads, land.scan_rows, land.asset_vulns, land.policy_checks).select("upload_id")
    accepted = route(uploads.drop("content")).where(F.col("accepted") & F.col("tool").isin(VULNERABILITY_TOOLS))
    return accepted.join(refused, "upload_id", "left_anti").select("source_file", "tool").distinct()


def build_gate(files: DataFrame, findings: DataFrame) -> DataFrame:
    counts = gate_counts(findings)
    out = files.join(counts, "source_file", "left").fillna(0, ["critical", "high", "medium", "low"])
    c = [F.col(x) for x in ("critical", "high", "medium", "low")]
    return out.select("source_file", "tool", "critical", "high", "medium", "low", verdict(*c).alias("verdict"))


def upload_build_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate verdict per scanned file: block on critical or high, warn on medium or low, else pass."""
    land = Landing(spark, root)
    return build_gate(gated_files(land), findings_table(land))


# ---------------------------------------------------------------- compliance over time


def control_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes in a control's status for a host between consecutive audit files, flagging regressions."""
    land = Landing(spark, root)
    keys = ["tool", "host", "name"]
    rows = with_scan_time(compliance_table(land), land.uploads)
    per_file = rows.groupBy(*keys, "source_file", "scanned_at").agg(F.max(status_severity(F.col("status"))).alias("sev"))
    seq = previous_in_sequence(per_file, keys, ["sev"]).withColumnRenamed("previous_source_file", "previous_file")
    changed = seq.where(F.col("previous_file").isNotNull() & (F.col("sev") != F.col("previous_sev")))
    return changed.select(
        *keys, "source_file", "previous_file",
        status_of_severity(F.col("previous_sev")).alias("from_status"),
        status_of_severity(F.col("sev")).alias("to_status"),
        (F.col("sev") > F.col("previous_sev")).alias("regression"),
    )


def weekly_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Findings, affected hosts and files per week of scan (Monday, UTC) and risk level."""
    land = Landing(spark, root)
    rows = with_scan_time(findings_table(land), land.uploads)
    return rows.groupBy(utc_week_start(F.col("scanned_at")).alias("week"), "risk").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("source_file").alias("files"),
    )


def host_tool_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which tools reported each host, and the first and last scan time seen for it."""
    land = Landing(spark, root)
    both = findings_table(land).select("host", "tool", "source_file").unionByName(
        compliance_table(land).select("host", "tool", "source_file")
    )
    rows = with_scan_time(both, land.uploads)
    return rows.groupBy("host").agg(
        F.countDistinct("tool").alias("tools"),
        F.min("scanned_at").alias("first_seen"),
        F.max("scanned_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- upload arrival


def upload_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late uploads arrive after their scan, per tool."""
    u = Landing(spark, root).uploads
    lag_micros = F.unix_micros("uploaded_at") - F.unix_micros("scanned_at")
    return u.groupBy("tool").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count("scanned_at").alias("timed"),
        count_if(lag_micros > F.lit(24 * MICROS_PER_HOUR)).alias("late"),
        (F.max(lag_micros) / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
    )


def daily_upload_volume(spark: SparkSession, root: str) -> DataFrame:
    """Uploads, distinct files and re-sent files per UTC day and tool."""
    u = Landing(spark, root).uploads.select("upload_id", "source_file", "tool", "uploaded_at")
    first = u.groupBy("source_file").agg(F.min("upload_id").alias("first_id"))
    rows = u.join(first, "source_file")
    return rows.groupBy(utc_date(F.col("uploaded_at")).alias("day"), "tool").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.countDistinct("source_file").alias("files"),
        count_if(F.col("upload_id") > F.col("first_id")).alias("resent"),
    )


def overdue_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings still reported by a scan after their fix deadline passed.

    A finding is identified by (tool, host, cve, name, port). It was found at the earliest scan
    time that reported it, with the risk of that scan (the highest if several); its deadline
    follows the risk as in ``remediation_due_dates``. It is overdue when a later scan of the
    same tool and host still reported it after the deadline. One row per overdue finding, with
    how many scans reported it and how many days past the deadline the last one was.
    """
    land = Landing(spark, root)
    keys = ["tool", "host", "cve", "name", "port"]
    rows = with_scan_time(findings_table(land), land.uploads).withColumn("rank", risk_rank(F.col("risk")))
    per = rows.groupBy(*keys).agg(
        F.min_by(F.struct("scanned_at", "rank"), F.struct("scanned_at", "rank")).alias("first"),
        F.max("scanned_at").alias("last_seen"),
        F.countDistinct("source_file").alias("files"),
    )
    first_risk = level_of_rank(F.col("first.rank"))
    due = due_date(first_risk, F.col("first.scanned_at"))
    late_micros = F.unix_micros("last_seen") - F.unix_micros(due)
    return per.select(
        *keys,
        first_risk.alias("risk"),
        F.col("first.scanned_at").alias("first_seen"),
        due.alias("due_at"),
        "last_seen",
        "files",
        (late_micros / F.lit(float(MICROS_PER_DAY))).alias("days_overdue"),
    ).where(F.col("last_seen") > F.col("due_at"))


# ---------------------------------------------------------------- accepted risks


def without_exempted(findings: DataFrame, exemptions: DataFrame, now: Column) -> DataFrame:
    """``findings`` without those whose CVE items all have an active exemption for their host.

    An exemption is active if it has no end or ends at ``now`` or later. ``expired_at`` is the latest end
    among the other exemptions of a finding's uncovered items. Findings without items stay. Each distinct
    host and CVE text is decided once, so repeated exemptions do not multiply findings.
    """
    ended = F.col("until") < now
    rules = exemptions.groupBy("host", F.col("cve").alias("item")).agg(
        F.max(F.coalesce(~ended, F.lit(True))).alias("active"), F.max(F.when(ended, F.col("until"))).alias("ended_at")
    )
    items = with_cve_items(findings.select("host", "cve").distinct()).join(rules, ["host", "item"], "left")
    active = F.coalesce("active", F.lit(False))
    decided = items.groupBy("host", "cve").agg(F.min(active).alias("exempt"), F.max(F.when(~active, F.col("ended_at"))).alias("expired_at"))
    joined = findings.join(decided, ["host", "cve"], "left").where(~F.coalesce("exempt", F.lit(False)))
    return joined.select(*findings.columns, "expired_at")


def exempted_findings(spark: SparkSession, root: str) -> DataFrame:
    """All findings but accepted risks, with the end of exemptions that had expired by the last upload."""
    land = Landing(spark, root)
    last_upload = land.uploads.select(F.max("uploaded_at")).scalar()
    return without_exempted(findings_table(land), land.table("exemptions"), last_upload)
