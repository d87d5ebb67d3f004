"""Records that probably describe one person or organisation, found by linkage.

Patients are linked through a shared SSN or the same name and birth date;
providers through a shared NPI or tax id.

Links never enumerate pairs: each group of rows sharing a key (an SSN, or a
case/accent-insensitive name plus birth date) becomes a star of edges from
every member to the group's smallest id.  Connected components of those
edges are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.columns import ci_ai
from claimguard.operators.graph import connected_components


def star_edges(members: DataFrame, keys: list, id_col: str = "patient_id") -> DataFrame:
    """Edges from each member id to the smallest id of its key group."""
    keyed = members.select(id_col, *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    key_cols = [f"_k{i}" for i in range(len(keys))]
    # Only groups of several ids have edges, so the join's right side is as small as the duplicates are few.
    heads = keyed.groupBy(*key_cols).agg(F.min(id_col).alias("dst"), F.max(id_col).alias("_last")).filter("dst < _last")
    return (
        keyed.join(heads, key_cols)
        .select(F.col(id_col).alias("src"), "dst")
        .filter(F.col("src") != F.col("dst"))
    )


def _clusters(edges: DataFrame, id_col: str) -> DataFrame:
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("cluster_size") >= 2)
        .select(
            F.col("node").alias(id_col),
            F.col("component").alias("cluster_id"),
            "cluster_size",
        )
    )


def same_name_edges(patients: DataFrame) -> DataFrame:
    """Links between patients with the same names, ignoring case and accents, and the same birth date."""
    known = patients.dropna(subset=["patient_id", "first_name", "last_name", "date_of_birth"])
    return star_edges(known, [ci_ai("first_name"), ci_ai("last_name"), F.col("date_of_birth")])


def patient_link_edges(patients: DataFrame) -> DataFrame:
    ids = patients.filter(F.col("patient_id").isNotNull())
    by_ssn = star_edges(ids.filter(F.col("ssn").isNotNull()), [F.col("ssn")])
    return by_ssn.unionByName(same_name_edges(patients))


def patient_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """patient_id, cluster_id (smallest id of the cluster) and cluster_size, clusters of 2+."""
    return _clusters(patient_link_edges(patients), "patient_id")


def provider_link_edges(providers: DataFrame) -> DataFrame:
    ids = providers.filter(F.col("provider_id").isNotNull())
    by_npi = star_edges(ids.filter(F.col("npi_number").isNotNull()), [F.col("npi_number")], "provider_id")
    by_tax = star_edges(ids.filter(F.col("tax_id").isNotNull()), [F.col("tax_id")], "provider_id")
    return by_npi.unionByName(by_tax)


def provider_duplicate_clusters(providers: DataFrame) -> DataFrame:
    """provider_id, cluster_id and cluster_size for providers sharing an NPI or tax id, transitively."""
    return _clusters(provider_link_edges(providers), "provider_id")


# DuckDB statement of the clusters for tests: pairwise links and recursive reachability
# are fine on test tables, never on the cluster.
PATIENT_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT a.patient_id AS s, b.patient_id AS d
  FROM patients a JOIN patients b ON a.ssn = b.ssn
  WHERE a.patient_id <> b.patient_id
  UNION
  SELECT a.patient_id, b.patient_id
  FROM patients a JOIN patients b
    ON lower(strip_accents(a.first_name)) = lower(strip_accents(b.first_name))
   AND lower(strip_accents(a.last_name)) = lower(strip_accents(b.last_name))
   AND a.date_of_birth = b.date_of_birth
  WHERE a.patient_id <> b.patient_id
),
reach(s, d) AS (
  SELECT s, d FROM links
  UNION
  SELECT r.s, l.d FROM reach r JOIN links l ON l.s = r.d
)
SELECT s AS patient_id, LEAST(s, MIN(d)) AS cluster_id,
       COUNT(DISTINCT d) + CASE WHEN bool_or(d = s) THEN 0 ELSE 1 END AS cluster_size
FROM reach GROUP BY s
"""


PROVIDER_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT a.provider_id AS s, b.provider_id AS d
  FROM providers a JOIN providers b ON a.npi_number = b.npi_number
  WHERE a.provider_id <> b.provider_id
  UNION
  SELECT a.provider_id, b.provider_id
  FROM providers a JOIN providers b ON a.tax_id = b.tax_id
  WHERE a.provider_id <> b.provider_id
),
reach(s, d) AS (
  SELECT s, d FROM links
  UNION
  SELECT r.s, l.d FROM reach r JOIN links l ON l.s = r.d
)
SELECT s AS provider_id, LEAST(s, MIN(d)) AS cluster_id,
       COUNT(DISTINCT d) + CASE WHEN bool_or(d = s) THEN 0 ELSE 1 END AS cluster_size
FROM reach GROUP BY s
"""
