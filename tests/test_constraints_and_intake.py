"""Declared constraints, intake parsing and the patient change merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimguard.operators import changes as CH
from claimguard.operators import constraints as K
from claimguard.operators import intake as I
from claimguard.operators import loads as L
from claimguard.operators.ordering import number_in_order, running_offsets
from claimguard.schema import CLAIMS, STORE_TABLES
from claimguard.sources.tables import read_table
from tests.conftest import assert_same_rows

RUN_TS = dt.datetime(2027, 1, 1, 6, 0, 0)


def store(spark, folder):
    return {name: read_table(spark, folder, name) for name in STORE_TABLES}


@pytest.mark.parametrize(
    "op, sql",
    [
        (K.not_null_violations, K.not_null_violations_sql()),
        (K.unique_violations, K.unique_violations_sql()),
        (K.foreign_key_violations, K.foreign_key_violations_sql()),
        (K.domain_violations, K.domain_violations_sql()),
        (K.row_check_violations, K.ROW_CHECK_VIOLATIONS_SQL),
        (K.width_violations, K.width_violations_sql()),
    ],
    ids=["not_null", "unique", "foreign_key", "domain", "row_check", "width"],
)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_constraint_matches_sql(spark, sf001_dir, odd_dir, duck_sf001, duck_odd, op, sql, which):
    folder, con = (sf001_dir, duck_sf001) if which == "sf" else (odd_dir, duck_odd)
    assert_same_rows(op(store(spark, folder)), con, sql)


def test_enforce_matches_sql(spark, sf001_dir, duck_sf001):
    claims = read_table(spark, sf001_dir, "claims")
    assert_same_rows(K.enforce_constraints(claims), duck_sf001, K.enforce_constraints_sql())


def test_enforce_splits_without_loss(spark, sf001_dir):
    claims = read_table(spark, sf001_dir, "claims")
    out = tempfile.mkdtemp(prefix="enforce-")
    counts = K.write_enforced(claims, out)
    accepted, rejected = K.read_enforced(spark, out, True), K.read_enforced(spark, out, False)
    assert counts == {"accepted": accepted.count(), "quarantined": rejected.count()}
    assert accepted.schema == claims.schema
    both = accepted.unionByName(rejected.drop("reasons"))
    assert sorted(both.collect(), key=repr) == sorted(claims.collect(), key=repr)
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_enforce_fail_mode_writes_nothing(spark, sf001_dir):
    claims = read_table(spark, sf001_dir, "claims")
    out = tempfile.mkdtemp(prefix="enforce-fail-")
    with pytest.raises(K.ConstraintViolation, match="claim"):
        K.write_enforced(claims, out, mode="fail")
    # A rejected row without an id stops the load too.
    with pytest.raises(K.ConstraintViolation):
        K.write_enforced(claims.limit(1).withColumn("claim_id", F.lit(None).cast("long")).withColumn("patient_id", F.lit(None).cast("long")), out, mode="fail")
    assert not os.listdir(out)


def test_cascade_delete(spark):
    claims = spark.createDataFrame([(1,), (2,), (3,)], "claim_id long")
    lines = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 2), (13, None), (14, 9), (14, 9)], "line_id long, claim_id long"
    )
    ids = spark.createDataFrame([(1,), (9,), (77,)], "claim_id long")
    kept_claims, kept_lines = K.cascade_delete(claims, lines, ids)
    assert sorted(r[0] for r in kept_claims.collect()) == [2, 3]
    assert sorted((r[0], r[1]) for r in kept_lines.collect()) == [(12, 2), (13, None)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_nan_to_null_and_conform_match_sql(spark, sf001_dir, odd_dir, duck_sf001, duck_odd, which):
    folder, con = (sf001_dir, duck_sf001) if which == "sf" else (odd_dir, duck_odd)
    raw = read_table(spark, folder, "claim_intake")
    assert_same_rows(I.nan_to_null(raw), con, I.nan_to_null_sql())
    assert_same_rows(I.conform_types(raw), con, I.conform_types_sql())
    assert_same_rows(I.validate_intake(raw), con, I.load_claim_intake_sql())


def test_money_and_date_parsing_edges(spark):
    # Made-up raw field values covering the parsing edges.
    values = [
        " 12.345 ", "12.344999", "-0.005", "1,250.00", "$5.00", "NaN", " nan ", "",
        "99999999.994", "99999999.995", "7", "7.", ".5", "12345678901234567890123",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [
        r[0]
        for r in df.select(I.parse_money(I._clean("v")).cast("string")).collect()
    ]
    assert got == [
        "12.35", "12.34", "-0.01", None, None, None, None, None,
        "99999999.99", None, "7.00", None, None, None,
    ]
    dates = spark.createDataFrame([("2026-02-28",), ("2026-02-30",), ("12/21/2026",), ("2024-02-29",)], "v string")
    parsed = [r[0] for r in dates.select(I.parse_date(F.col("v"))).collect()]
    assert parsed == [dt.date(2026, 2, 28), None, None, dt.date(2024, 2, 29)]


def test_nan_to_null_keeps_other_values(spark):
    # Made-up intake row with markers and near-markers.
    row = ("f.csv", 1, " NaN ", "NaNa", "N/A", "  ", "", " x ")
    df = spark.createDataFrame([row], "file_name string, row_number int, a string, b string, c string, d string, e string, g string")
    assert tuple(I.nan_to_null(df).first()) == ("f.csv", 1, None, "NaNa", "N/A", None, None, " x ")


def test_assign_claim_ids_continues_after_largest(spark):
    # Made-up intake keys: two unusable ids, one usable, one repeated row.
    intake = spark.createDataFrame(
        [("b.csv", 2, "X12"), ("a.csv", 5, None), ("a.csv", 1, " 42 "), ("b.csv", 2, "X12"), ("a.csv", 9, "7a")],
        "file_name string, row_number int, claim_id string",
    )
    claims = spark.createDataFrame([(100,), (250,)], "claim_id long")
    rows = sorted(tuple(r) for r in I.assign_claim_ids(intake, claims).collect())
    assert rows == [
        ("a.csv", 1, 42, False), ("a.csv", 5, 251, True), ("a.csv", 9, 252, True), ("b.csv", 2, 253, True),
    ]


def test_numbering_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    seq = number_in_order(df, ["k"]).collect()
    assert sorted(r["_seq"] for r in seq) == list(range(1, 5001))
    assert all(r["_seq"] == r["k"] + 1 for r in seq)


def test_apply_defaults_only_fills_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "claim_id long, status string")
    row = I.apply_defaults(df, "claims", RUN_TS).first()
    assert row["status"] is None and row["created_date"] == RUN_TS
    row = I.apply_defaults(spark.createDataFrame([(1,)], "claim_id long"), "claims", RUN_TS).first()
    assert row["status"] == "Submitted"


def test_intake_load_is_restart_safe(spark, sf001_dir):
    raw = read_table(spark, sf001_dir, "claim_intake")
    out = tempfile.mkdtemp(prefix="intake-")
    L.load_intake(raw, RUN_TS, out)
    first = L.loaded_verdicts(spark, out).count()
    L.load_intake(raw, RUN_TS, out)
    L.load_intake(raw, RUN_TS + dt.timedelta(days=1), out)
    verdicts = L.loaded_verdicts(spark, out)
    assert verdicts.count() == first == raw.dropDuplicates(["file_name", "row_number"]).count()
    claims = L.loaded_claims(spark, out)
    assert claims.count() == verdicts.filter("accepted").count()
    assert claims.columns == CLAIMS.names
    assert claims.filter(F.col("created_date") != F.lit(RUN_TS)).count() == 0


def test_deliveries_with_one_run_time_keep_all_rows(spark, sf001_dir):
    raw = read_table(spark, sf001_dir, "claim_intake").dropDuplicates(["file_name", "row_number"])
    first, second = raw.filter("row_number % 2 = 0"), raw.filter("row_number % 2 = 1")
    out = tempfile.mkdtemp(prefix="intake-")
    for delivery in (first, second, first, second):
        L.load_intake(delivery, RUN_TS, out)
    assert L.loaded_verdicts(spark, out).count() == raw.count()


def test_a_load_stopped_before_its_ledger_leaves_no_duplicates(spark, sf001_dir, monkeypatch):
    raw = read_table(spark, sf001_dir, "claim_intake")
    out = tempfile.mkdtemp(prefix="intake-")
    write = L._write_partition

    def stop_at_ledger(df, path):
        if path.endswith("/ledger"):
            raise RuntimeError("stopped")
        write(df, path)

    with monkeypatch.context() as m:
        m.setattr(L, "_write_partition", stop_at_ledger)
        with pytest.raises(RuntimeError):
            L.load_intake(raw, RUN_TS, out)
    assert L.loaded_claims(spark, out).isEmpty()
    L.load_intake(raw, RUN_TS + dt.timedelta(hours=1), out)
    assert L.loaded_claims(spark, out).count() == L.loaded_verdicts(spark, out).filter("accepted").count()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_patient_changes_match_sql(spark, sf001_dir, odd_dir, duck_sf001, duck_odd, which):
    folder, con = (sf001_dir, duck_sf001) if which == "sf" else (odd_dir, duck_odd)
    merged = CH.apply_patient_changes(
        read_table(spark, folder, "patients"), read_table(spark, folder, "patient_changes"), RUN_TS
    )
    assert_same_rows(merged, con, CH.apply_patient_changes_sql(RUN_TS))


def test_running_offsets_match_a_cumulative_sum(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") * 7 % 3000).alias("k"), (F.col("id") % 5 + 1).alias("size")
    ).repartition(11)
    rows = sorted((r["k"], r["size"], r["_before"]) for r in running_offsets(df, ["k"], "size").collect())
    total = 0
    for k, size, before in rows:
        assert before == total
        total += size
