"""Approximate aggregates within their stated error; duplicate clusters against union-find."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import pytest

from claimguard.operators import approx as AP
from claimguard.operators import clusters as CL
from claimguard.operators import graph
from claimguard.operators.graph import connected_components
from claimguard.sources.intermediate import written
from claimguard.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_distinct_patients_within_error(spark, sf001_dir, odd_dir, which):
    claims = read_table(spark, sf001_dir if which == "sf" else odd_dir, "claims")
    rows = claims.select("provider_id", "patient_id").collect()
    exact, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        if r["provider_id"] is None:
            continue
        counts[r["provider_id"]] += 1
        if r["patient_id"] is not None:
            exact[r["provider_id"]].add(r["patient_id"])
    got = AP.approx_distinct_patients_by_provider(claims).collect()
    assert len(got) == len(counts)
    for r in got:
        n = len(exact[r["provider_id"]])
        assert r["claim_count"] == counts[r["provider_id"]]
        bound = 1 if n < 20 else 0.05 * n
        assert abs(r["approx_patients"] - n) <= bound


def test_delay_quantiles_within_rank_error(spark, sf001_dir):
    claims = read_table(spark, sf001_dir, "claims")
    rows = claims.filter("service_start_date is not null and submitted_date is not null").select(
        "claim_type", "service_start_date", "submitted_date"
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["claim_type"]].append((r["submitted_date"] - r["service_start_date"]).days)
    got = AP.approx_submission_delay_quantiles(claims).collect()
    assert len(got) == len(groups)
    for r in got:
        delays = sorted(groups[r["claim_type"]])
        n = len(delays)
        assert r["claims"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = r[col]
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks, f"{col} is not a delay of the group"
            assert min(abs(k - q * n) for k in ranks) <= slack


def _fold(s):
    return "".join(
        ch for ch in unicodedata.normalize("NFD", s.lower()) if unicodedata.category(ch) != "Mn"
    )


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = defaultdict(set)
    for r in rows:
        pid = r["patient_id"]
        parent.setdefault(pid, pid)
        if r["ssn"] is not None:
            keys[("s", r["ssn"])].add(pid)
        if None not in (r["first_name"], r["last_name"], r["date_of_birth"]):
            keys[("n", _fold(r["first_name"]), _fold(r["last_name"]), r["date_of_birth"])].add(pid)
    for ids in keys.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(set)
    for pid in parent:
        members[find(pid)].add(pid)
    return {
        (pid, min(m), len(m)) for m in members.values() if len(m) >= 2 for pid in m
    }


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_clusters_match_union_find(spark, sf001_dir, odd_dir, which):
    patients = read_table(spark, sf001_dir if which == "sf" else odd_dir, "patients")
    want = brute_force_clusters(
        patients.select("patient_id", "ssn", "first_name", "last_name", "date_of_birth").collect()
    )
    got = {tuple(r) for r in CL.patient_duplicate_clusters(patients).collect()}
    assert got == want


def test_clusters_chain_through_both_links(spark):
    # Made-up people: 1-2 share an SSN, 2-3 share a name and birth date, 4 repeats alone.
    rows = [
        (1, "111-11-1111", "Ann", "Lee", "1980-01-01"),
        (2, "111-11-1111", "José", "Ruiz", "1975-05-05"),
        (3, "222-22-2222", "jose", "RUIZ", "1975-05-05"),
        (4, "333-33-3333", "Bo", "Kim", "1990-01-01"),
        (4, "333-33-3333", "Bo", "Kim", "1990-01-01"),
        (5, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "patient_id long, ssn string, first_name string, last_name string, dob string")
    df = df.selectExpr("patient_id", "ssn", "first_name", "last_name", "cast(dob as date) as date_of_birth")
    got = sorted(tuple(r) for r in CL.patient_duplicate_clusters(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id as src", "id + 1 as dst")
    comps = connected_components(edges)
    assert comps.select("component").distinct().collect()[0][0] == 1
    assert comps.count() == 300


def test_components_leave_one_row_per_node_and_one_folder(spark):
    # A hub with many leaves, a ring and a pair, each edge given twice.
    edges = [(0, i) for i in range(1, 200)] + [(i, 300 + (i - 299) % 50) for i in range(300, 350)] + [(401, 400)]
    root = spark.conf.get("spark.checkpoint.dir")
    files = lambda: {folder for folder, _, names in os.walk(root) if any(n.endswith(".parquet") or n.startswith("part-") for n in names)}
    before = files()
    comps = connected_components(spark.createDataFrame(edges * 2, "src long, dst long"))
    assert len(files() - before) == 1
    want = [(i, 0) for i in range(200)] + [(i, 300) for i in range(300, 350)] + [(400, 400), (401, 400)]
    assert sorted(tuple(r) for r in comps.collect()) == want


def test_components_are_the_same_with_and_without_a_last_step(spark, monkeypatch):
    # Text nodes: a chain, a star and a pair.
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)] + [("s", f"t{i}") for i in range(100)] + [("y", "x"), ("z", "z")]
    want = [(f"c{i:03}", "c000") for i in range(151)] + [("s", "s")] + [(f"t{i}", "s") for i in range(100)] + [("x", "x"), ("y", "x")]
    steps = []
    monkeypatch.setattr(graph, "written", lambda df, purpose: steps.append(purpose) or written(df, purpose))
    for last, most in ((0, 99), (60, 99), (10_000, 2)):
        monkeypatch.setattr(graph, "LAST_EDGES", last)
        steps.clear()
        comps = connected_components(spark.createDataFrame(edges, "src string, dst string"))
        assert sorted(tuple(r) for r in comps.collect()) == sorted(want)
        assert len(steps) <= most


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_provider_clusters_match_union_find(spark, sf001_dir, odd_dir, which):
    providers = read_table(spark, sf001_dir if which == "sf" else odd_dir, "providers")
    rows = providers.select("provider_id", "npi_number", "tax_id").collect()
    parent = {r["provider_id"]: r["provider_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = defaultdict(set)
    for r in rows:
        for kind in ("npi_number", "tax_id"):
            if r[kind] is not None:
                groups[(kind, r[kind])].add(r["provider_id"])
    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for pid in parent:
        members[find(pid)].add(pid)
    want = {(pid, min(m), len(m)) for m in members.values() if len(m) >= 2 for pid in m}
    got = {tuple(r) for r in CL.provider_duplicate_clusters(providers).collect()}
    assert got == want
