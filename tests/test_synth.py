"""Generated data: defects at their positions, partition-independent output."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimguard import jobs
from claimguard.sources.tables import read_table

TODAY = dt.date(2026, 12, 31)


def test_generated_jobs(spark, tiny_dir):
    codes = jobs.code_lookups(spark, tiny_dir)
    assert codes.groupBy("lookup", "code").count().filter("count > 1").count() == 0
    stored = {r[0] for r in read_table(spark, tiny_dir, "diagnosis_codes").select("diagnosis_code").collect()}
    assert stored <= {r["code"] for r in codes.filter("lookup = 'diagnosis_codes'").collect()}
    counts = {r["table_name"]: r["row_count"] for r in jobs.generate_claims_dataset(spark, tiny_dir).collect()}
    for name in ("patients", "providers", "claims"):
        assert counts[name] == read_table(spark, tiny_dir, name).count()
    assert counts["claims"] <= counts["claim_lines"] <= 5 * counts["claims"]
