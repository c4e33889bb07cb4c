"""Plain-Python readings of the adapter rules, used as independent oracles in the tests.

They work one document at a time with the standard library's JSON and XML parsers, the way a
single-machine script would, and are only ever run on small test tables.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

RISKS = {"CRITICAL", "HIGH", "MEDIUM", "LOW"}


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKey(k)
        out[k] = v
    return out


def load_json(text):
    """Parsed document, or None when empty, malformed or holding a repeated key."""
    if text is None or text == "":
        return None
    try:
        return json.loads(text, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None


def _s(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"))
    return str(x)


def _or(*vals):
    for v in vals[:-1]:
        if v not in (None, ""):
            return v
    return vals[-1]


def _br(x):
    return None if x is None else x.replace("\n", "<br/>")


def _obj(x):
    return x if isinstance(x, dict) else {}


def trivy_rows(docs):
    rows = []
    for source_file, content in docs:
        data = load_json(content)
        if not isinstance(data, dict):
            continue
        recs = []
        if "vulnerabilities" in data:
            for v in data["vulnerabilities"] or []:
                v = _obj(v)
                cve = _or(_s(v.get("VulnerabilityID")), _s(v.get("id")), _s(v.get("cve", "")))
                loc = v.get("location", {})
                host = _s(loc.get("image", "")) if isinstance(loc, dict) else ""
                pkg = None
                if isinstance(loc, dict) and isinstance(loc.get("dependency"), dict):
                    p = loc["dependency"].get("package")
                    pkg = _s(p.get("name")) if isinstance(p, dict) else None
                name = _or(pkg, _s(v.get("PkgName")), _s(v.get("name")), _s(v.get("message")), cve)
                desc = _or(_s(v.get("Description")), _s(v.get("description", "")))
                sol = _or(_s(v.get("FixedVersion")), _s(v.get("solution", "")))
                if not sol or sol == "No solution provided":
                    sol = "No fix available"
                risk = _or(_s(v.get("Severity")), _s(v.get("severity", "")))
                recs.append((cve, risk, host, name, desc, sol))
        elif "Results" in data:
            for r in data["Results"] or []:
                r = _obj(r)
                target = _s(r.get("Target", ""))
                for v in r.get("Vulnerabilities") or []:
                    v = _obj(v)
                    desc = _s(v.get("Description", ""))
                    if not desc:
                        desc = _s(v.get("Title", ""))
                    fixed = _s(v.get("FixedVersion", ""))
                    sol = f"Upgrade to version {fixed}" if fixed else "No fix available"
                    recs.append((_s(v.get("VulnerabilityID", "")), _s(v.get("Severity", "")), target,
                                 _s(v.get("PkgName", "")), desc, sol))
        for cve, risk, host, name, desc, sol in recs:
            risk = None if risk is None else risk.upper()
            if risk in RISKS:
                rows.append((source_file, cve, risk, host, 0, name, _br(desc), _br(sol), "", ""))
    return rows


def semgrep_rows(docs):
    rows = []
    for source_file, content in docs:
        data = load_json(content)
        if not isinstance(data, dict):
            continue
        for r in data.get("results") or []:
            r = _obj(r)
            start, end, extra = _obj(r.get("start")), _obj(r.get("end")), _obj(r.get("extra"))
            sl, el = start.get("line", 0), end.get("line", 0)
            path = r.get("path", "")
            ev = f"Line {'None' if sl is None else _s(sl)} - {'None' if el is None else _s(el)} in file : {'None' if path is None else _s(path)}"
            rows.append((source_file, "", "Medium", "semgrep", None if sl is None else int(sl),
                         _s(r.get("check_id", "")), _br(_s(extra.get("message", ""))),
                         _br(_s(extra.get("fix", ""))), _br(ev), ""))
    return rows


def parse_xml(content):
    if content is None or content == "":
        return None
    try:
        return ET.fromstring(content)
    except ET.ParseError:
        return None


def burp_rows(docs):
    rows = []
    for source_file, content in docs:
        root = parse_xml(content)
        if root is None:
            continue
        for issue in root.findall("issue"):
            sev = issue.findtext("severity", "")
            h = issue.find("host")
            host = (h.text or h.get("ip", "") or "") if h is not None else ""
            bg, det = issue.findtext("issueBackground", ""), issue.findtext("issueDetail", "")
            rb, rd = issue.findtext("remediationBackground", ""), issue.findtext("remediationDetail", "")
            ev = ""
            rr = issue.find("requestresponse")
            if rr is not None and rr.find("request") is not None:
                ev = rr.find("request").text or ""
            if sev.upper() in RISKS:
                rows.append((source_file, "", sev.upper(), host, 0, issue.findtext("name", ""),
                             _br(bg if bg else det), _br(rb if rb else rd), _br(ev), ""))
    return rows


def web_issue_text_rows(docs):
    rows = []
    for source_file, content in docs:
        root = parse_xml(content)
        if root is None:
            continue
        for pos, issue in enumerate(root.findall("issue")):
            b, d = issue.find("issueBackground"), issue.find("issueDetail")
            bt = "" if b is None else (b.text or "")
            dt = "" if d is None else (d.text or "")
            filled = bt + "<br/><br/>" + dt
            rows.append((source_file, pos, filled, filled if b is not None and d is not None else None))
    return rows


def clean_scope(scope):
    if not scope:
        return ""
    s = str(scope).strip().replace("\\/", "/").replace("https://", "").replace("http://", "")
    s = s.split("/")[0].split(":")[0]
    return re.sub(r"[^a-zA-Z0-9.\-]", "", s)


CRITICALITY = {"critical": "CRITICAL", "c": "CRITICAL", "high": "HIGH", "h": "HIGH",
               "medium": "MEDIUM", "m": "MEDIUM", "low": "LOW", "l": "LOW"}


def _pystr(x):
    if x is None:
        return "None"
    if isinstance(x, bool):
        return "True" if x else "False"
    return str(x)


def effective_pages(pages):
    """``{program: [(offset, items list)]}`` as the paging loop walks the landed pages."""
    by = {}
    for program, offset, body in set(pages):
        data = load_json(body) if body is not None else None
        by.setdefault(program, {})[offset] = data
    out = {}
    for program, offsets in by.items():
        taken, total_items, offset = [], 0, 0
        while True:
            data = offsets.get(offset)
            items = data.get("items") if isinstance(data, dict) else None
            if not isinstance(items, list) or not items:
                break
            taken.append((offset, items))
            total_items += len(items)
            pag = data.get("pagination")
            total = pag.get("total", 0) if isinstance(pag, dict) else 0
            if total is None or total_items >= total:
                break
            offset += 100
        if taken:
            out[program] = taken
    return out


def format_description(text):
    return str(text).replace("\n", "<br/>") if text else ""


def _crit(r):
    c = r.get("criticity", "")
    if not c and isinstance(r.get("cvss"), dict):
        c = r["cvss"].get("criticity", "")
    return c


def bounty_rows(pages, details):
    """(joined, actionable, export) rows of the exporter, from landed pages and details."""
    detail_bodies = dict(details)
    joined, actionable, export = [], [], []
    for program, taken in effective_pages(pages).items():
        for offset, items in taken:
            for position, s in enumerate(items):
                s = s if isinstance(s, dict) else {}
                rid = s.get("id")
                key = _s(rid) if rid not in (None, 0, "", False) else (s.get("local_id", "") or "")
                d = load_json(detail_bodies.get(key)) if key != "" else None
                usable = isinstance(d, dict) and len(d) > 0
                report = d if usable else s
                joined.append((program, offset, position, key, key != "" and usable, key != "" and not usable,
                               _s(report.get("local_id", "")), _s(report.get("title", ""))))
                if not usable:
                    continue
                state = d.get("workflow_state", "")
                if not state and isinstance(d.get("status"), dict):
                    state = d["status"].get("workflow_state", "")
                if not state and isinstance(d.get("workflow"), dict):
                    state = d["workflow"].get("state", "")
                if not (_pystr(state).lower() == "accepted" and _pystr(d.get("ask_for_fix_verification_status", "")) == "PENDING"):
                    continue
                crit = _crit(d)
                risk = CRITICALITY.get(str(crit).lower().strip()) if crit else None
                actionable.append((program, offset, position, key, _s(state), risk))
                if risk is None:
                    continue
                desc = d.get("description_html", "") or d.get("description", "")
                link = d.get("remediation_link", "")
                if not link and isinstance(d.get("bug_type"), dict):
                    link = d["bug_type"].get("remediation_link", "")
                scope = d.get("scope", "")
                export.append((program, offset, position, _s(d.get("local_id", "")) or "", risk,
                               clean_scope(scope) if scope else "", "0", _s(d.get("title", "")) or "",
                               format_description(desc), format_description(link) if link else format_description(desc), "", ""))
    return joined, actionable, export
