"""Adapters for JSON and XML report documents.

Each takes ``(source_file, content)`` rows, one per report, parses every document once inside the
JVM and explodes it into finding rows. Documents are spread over tasks by file; nothing is
collected to the driver. Malformed and empty documents give no rows (see the upload quarantine).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions import variant as V
from scanfold.functions.large_json import code_scan_pieces, container_scan_pieces, small_documents
from scanfold.functions.levels import is_risk, uppercase_level
from scanfold.functions.text import breaks
from scanfold.schemas import FINDINGS_COLUMNS
from scanfold.sources.xml_reports import BLANK, parse_xml

OUTPUT = ["source_file", *FINDINGS_COLUMNS]


def _finalise(df: DataFrame, filter_risk: bool = True) -> DataFrame:
    out = df.select(*OUTPUT)
    return out.where(is_risk("risk")) if filter_risk else out


# ---------------------------------------------------------------- container and dependency scans


def fix_advice_sql(fixed: str, layout: str) -> str:
    """Remediation text from a fixed version (SQL).

    Current layout: 'Upgrade to version {v}', else 'No fix available'. Older layout: the bare
    value, where an empty value or 'No solution provided' gives 'No fix available'.
    """
    if layout == "modern":
        return f"CASE WHEN nullif({fixed}, '') IS NOT NULL THEN concat('Upgrade to version ', {fixed}) ELSE 'No fix available' END"
    return f"CASE WHEN nullif({fixed}, '') IS NULL OR {fixed} = 'No solution provided' THEN 'No fix available' ELSE {fixed} END"


def _first_non_empty_or_last_sql(*exprs: str) -> str:
    *head, last = exprs
    return "coalesce(" + ", ".join([f"nullif({e}, '')" for e in head] + [last]) + ")"


def _modern_sql(v: str, r: str) -> str:
    description = _first_non_empty_or_last_sql(V.sql_text(v, "Description"), V.sql_text_or(v, "Title"))
    remediation = fix_advice_sql(V.sql_text(v, "FixedVersion"), "modern")
    return (
        f"named_struct('cve', {V.sql_text_or(v, 'VulnerabilityID')}, 'risk', {V.sql_text_or(v, 'Severity')}, "
        f"'host', {V.sql_text_or(r, 'Target')}, 'name', {V.sql_text_or(v, 'PkgName')}, "
        f"'description', {description}, 'remediation', {remediation})"
    )


def _legacy_sql(v: str) -> str:
    cve = _first_non_empty_or_last_sql(V.sql_text(v, "VulnerabilityID"), V.sql_text(v, "id"), V.sql_text_or(v, "cve"))
    location = V.sql_node(v, "location")
    host = f"CASE WHEN {V.sql_is_object(location)} THEN {V.sql_text_or(location, 'image')} ELSE '' END"
    name = _first_non_empty_or_last_sql(
        V.sql_text(v, "location.dependency.package.name"), V.sql_text(v, "PkgName"), V.sql_text(v, "name"),
        V.sql_text(v, "message"), cve,
    )
    solution = _first_non_empty_or_last_sql(V.sql_text(v, "FixedVersion"), V.sql_text_or(v, "solution"))
    remediation = fix_advice_sql(solution, "legacy")
    return (
        f"named_struct('cve', {cve}, 'risk', {_first_non_empty_or_last_sql(V.sql_text(v, 'Severity'), V.sql_text_or(v, 'severity'))}, "
        f"'host', {host}, 'name', {name}, "
        f"'description', {_first_non_empty_or_last_sql(V.sql_text(v, 'Description'), V.sql_text_or(v, 'description'))}, "
        f"'remediation', {remediation})"
    )


def trivy_vulnerabilities(docs: DataFrame) -> DataFrame:
    """One row per vulnerability of each container or dependency scan, before the risk filter.

    A document with the key ``vulnerabilities`` is read in the older layout (even if ``Results``
    is there too), else one with ``Results`` in the current layout; others give no rows. Both
    layouts are mapped to one array of uniform structs per document, so each document is parsed
    once and exploded once. Absent keys read as '', explicit nulls stay null; A -> B picks the
    first value that is neither null nor ''.
    """
    parsed = small_documents(docs, container_scan_pieces).select("source_file", V.parse_json("content").alias("doc"))
    is_obj = V.sql_is_object("doc")
    legacy = f"transform(coalesce(try_variant_get(doc, '$.vulnerabilities', 'array<variant>'), array()), v -> {_legacy_sql('v')})"
    modern = (
        "flatten(transform(coalesce(try_variant_get(doc, '$.Results', 'array<variant>'), array()), "
        f"r -> transform(coalesce(try_variant_get(r, '$.Vulnerabilities', 'array<variant>'), array()), v -> {_modern_sql('v', 'r')})))"
    )
    records = (
        f"CASE WHEN {is_obj} AND {V.sql_node('doc', 'vulnerabilities')} IS NOT NULL THEN {legacy} "
        f"WHEN {is_obj} AND {V.sql_node('doc', 'Results')} IS NOT NULL THEN {modern} END"
    )
    return parsed.selectExpr("source_file", f"inline({records})")


def trivy(docs: DataFrame) -> DataFrame:
    """Container and dependency scan documents to findings, keeping the four real risk levels."""
    return _finalise(
        trivy_vulnerabilities(docs).select(
            "source_file",
            "cve",
            uppercase_level("risk").alias("risk"),
            "host",
            F.lit(0).cast("bigint").alias("port"),
            "name",
            breaks("description").alias("description"),
            breaks("remediation").alias("remediation"),
            F.lit("").alias("evidence"),
            F.lit("").alias("vpr_score"),
        )
    )


# ---------------------------------------------------------------- code scans


def _line_sql(obj: str) -> tuple[str, str]:
    """(line as integer, line as printed) of a start or end object; an absent object counts as empty."""
    present = f"({V.sql_is_object(obj)} AND {V.sql_node(obj, 'line')} IS NOT NULL)"
    number = f"CASE WHEN NOT {present} THEN 0L ELSE try_variant_get({obj}, '$.line', 'bigint') END"
    printed = (
        f"CASE WHEN NOT {present} THEN '0' WHEN is_variant_null({V.sql_node(obj, 'line')}) THEN 'None' "
        f"ELSE {V.sql_text(obj, 'line')} END"
    )
    return number, printed


def _object_text_sql(obj: str, key: str) -> str:
    return f"CASE WHEN {V.sql_is_object(obj)} THEN {V.sql_text_or(obj, key)} ELSE '' END"


def _breaks_sql(expr: str) -> str:
    return f"replace({expr}, char(10), '<br/>')"


def semgrep(docs: DataFrame) -> DataFrame:
    """Code-scan result documents to one findings row per result; the start line is the port.

    cve '', risk 'Medium' as written, host 'semgrep'; evidence is 'Line S - E in file : P'.
    A key that is absent gives its default, an explicit null stays null (and prints as None in the
    evidence). No row is filtered.
    """
    parsed = small_documents(docs, code_scan_pieces).select("source_file", V.parse_json("content").alias("doc"))
    results = parsed.select(
        "source_file",
        F.explode(F.when(V.is_object(F.col("doc")), V.items(F.col("doc"), "results"))).alias("r"),
    )
    start, end, extra = V.sql_node("r", "start"), V.sql_node("r", "end"), V.sql_node("r", "extra")
    start_line, start_printed = _line_sql(start)
    _, end_printed = _line_sql(end)
    path = V.sql_text_or("r", "path")
    evidence = f"concat('Line ', {start_printed}, ' - ', {end_printed}, ' in file : ', coalesce({path}, 'None'))"
    return results.selectExpr(
        "source_file",
        "'' AS cve",
        "'Medium' AS risk",
        "'semgrep' AS host",
        f"{start_line} AS port",
        f"{V.sql_text_or('r', 'check_id')} AS name",
        f"{_breaks_sql(_object_text_sql(extra, 'message'))} AS description",
        f"{_breaks_sql(_object_text_sql(extra, 'fix'))} AS remediation",
        f"{_breaks_sql(evidence)} AS evidence",
        "'' AS vpr_score",
    )


# ---------------------------------------------------------------- web scans


def _first_text(c: Column) -> Column:
    """Text of the first occurrence of an element, '' when absent or empty."""
    return F.coalesce(F.get(c, 0), F.lit(""))


def burp_issues(docs: DataFrame) -> DataFrame:
    """The root's direct ``issue`` children of each web-scan document, with their 0-based position."""
    parsed = docs.select("source_file", parse_xml(F.col("content")).alias("doc"))
    # The outer form keeps Spark from inferring a non-empty filter on the array, which would
    # copy the XML parse below the generator; documents without issues are dropped after it.
    issues = parsed.select("source_file", F.posexplode_outer(F.col("doc.issue")).alias("position", "i"))
    return issues.where(F.col("position").isNotNull())


# Text of the first request of an issue's first request/response pair, '' when absent.
FIRST_REQUEST = "coalesce(get(get(i.requestresponse, 0).request, 0)._VALUE, '')"


def burp(docs: DataFrame) -> DataFrame:
    """Web-scan XML exports to findings, one per top-level issue with a real risk level.

    host is the host element's text, else its ip attribute; description is issueBackground, else
    issueDetail; remediation likewise; evidence is the first request of the first
    requestresponse, not decoded. Absent elements give ''.
    """

    def first_of(a: str, b: str) -> str:
        return f"coalesce(nullif(get(i.{a}, 0), ''), nullif(get(i.{b}, 0), ''), '')"

    return burp_issues(docs).selectExpr(
        "source_file",
        "'' AS cve",
        "upper(coalesce(get(i.severity, 0), '')) AS risk",
        f"coalesce(nullif(replace(get(i.host, 0)._VALUE, '{BLANK}', ''), ''), nullif(get(i.host, 0)._ip, ''), '') AS host",
        "0L AS port",
        "coalesce(get(i.name, 0), '') AS name",
        f"{_breaks_sql(first_of('issueBackground', 'issueDetail'))} AS description",
        f"{_breaks_sql(first_of('remediationBackground', 'remediationDetail'))} AS remediation",
        f"{_breaks_sql(FIRST_REQUEST)} AS evidence",
        "'' AS vpr_score",
    ).where("risk IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')")


def web_issue_text_combined(docs: DataFrame, sep: str = "<br/><br/>") -> DataFrame:
    """Background and detail text of every top-level issue joined into one description, two ways.

    ``filled`` treats a missing part as ''; ``strict`` is null unless both elements are present
    (an empty element is present with text '').
    """
    i = F.col("i")
    bg, detail = i["issueBackground"], i["issueDetail"]
    bg_text, detail_text = _first_text(bg), _first_text(detail)
    joined = F.concat(bg_text, F.lit(sep), detail_text)
    return burp_issues(docs).select(
        "source_file",
        F.col("position").cast("bigint").alias("position"),
        joined.alias("filled"),
        F.when(bg.isNotNull() & detail.isNotNull(), joined).alias("strict"),
    )
