"""Per-line findings, intake file report and log trend against brute-force versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from claimguard.operators import intake as I
from claimguard.plans import checks as C
from claimguard.plans import line_findings as LF
from claimguard.sources.tables import load_claims_tables, read_table


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_line_findings_match_the_checks(spark, sf001_dir, odd_dir, which):
    t = load_claims_tables(spark, sf001_dir if which == "sf" else odd_dir)
    want = defaultdict(set)
    for r in C.orphaned_claim_lines(t).collect():
        want[r["line_id"]].add("1.2")
    for r in C.line_calculation_errors(t).collect():
        want[r["line_id"]].add("2.3")
    for r in C.negative_amounts(t).filter("table_name = 'claim_lines'").collect():
        want[int(r["record_key"])].add("2.4")
    for r in C.age_inappropriate_service(t).collect():
        want[r["line_id"]].add("3.2")
    got = {r["line_id"]: r["checks"] for r in LF.line_findings(t).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_intake_file_report(spark, sf001_dir):
    raw = read_table(spark, sf001_dir, "claim_intake")
    rows = raw.select("file_name", "row_number").collect()
    copies = Counter((r[0], r[1]) for r in rows)
    verdicts = I.validate_intake(raw).collect()
    got = {r["file_name"]: r for r in LF.intake_file_report(raw).collect()}
    files = {f for f, _ in copies}
    assert set(got) == files
    for f in files:
        keys = [k for k in copies if k[0] == f]
        r = got[f]
        assert r["rows_delivered"] == sum(copies[k] for k in keys)
        assert r["distinct_rows"] == len(keys)
        assert r["deliveries"] == max(copies[k] for k in keys)
        mine = [v for v in verdicts if v["file_name"] == f]
        assert r["accepted_rows"] == sum(v["accepted"] for v in mine)
        assert r["rejected_rows"] == sum(not v["accepted"] for v in mine)
        reasons = Counter(x for v in mine for x in v["reasons"])
        if reasons:
            best = sorted(reasons.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            assert r["top_reason"] == best
        else:
            assert r["top_reason"] is None


def test_quality_log_trend(spark, sf001_dir):
    log = read_table(spark, sf001_dir, "data_quality_log")
    got = LF.quality_log_trend(log).collect()
    groups = defaultdict(list)
    for r in log.collect():
        groups[(r["check_name"], r["check_date"].strftime("%Y-%m"))].append(r["issue_count"])
    assert len(got) == len(groups)
    by_name = defaultdict(list)
    for r in got:
        values = [v for v in groups[(r["check_name"], r["month"])] if v is not None]
        assert r["runs"] == len(groups[(r["check_name"], r["month"])])
        if values:
            assert r["mean_issues"] == pytest.approx(sum(values) / len(values))
        by_name[r["check_name"]].append(r)
    for rows in by_name.values():
        rows.sort(key=lambda r: r["month"])
        assert rows[0]["change"] is None
        for a, b in zip(rows, rows[1:]):
            if a["mean_issues"] is not None and b["mean_issues"] is not None:
                assert b["change"] == pytest.approx(b["mean_issues"] - a["mean_issues"])
