"""Ground-truth jobs: label hygiene, label sets from spreadsheets, and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.operators import label_repair, labels
from claimbench.plans.defaults import SCOPE_CTES_SQL, default_scope, busiest_standard
from claimbench.schemas import POSITIVE_SHEET
from claimbench.session import output_dir
from claimbench.sources import manifests, sheets
from claimbench.sources.sinks import write_parquet
from claimbench.sources.tables import Tables, load_tables


def binary_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest standard's usable label rows (values 0 and 1), repeats and conflicts kept."""
    t = load_tables(spark, source_dir)
    return labels.binary_labels(t.claim_labels, busiest_standard(t))


def merge_label_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per claim and standard (positive wins), with row counts and a conflict flag."""
    t = load_tables(spark, source_dir)
    return labels.merge_label_sets(t.claim_labels)


def project_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest standard's labels on the busiest benchmark's claims, one per claim."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return labels.project_labels(t, s.organization, s.project, s.standard)


def label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label pairs (claim, standard) that conflict, repeat or hold unusable values, for curation."""
    t = load_tables(spark, source_dir)
    return labels.label_conflicts(t.claim_labels)


def unscored_labelled_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled (claim, standard) pairs no finished job has scored yet."""
    t = load_tables(spark, source_dir)
    return labels.unscored_labelled_claims(t)


def read_label_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every saved manifest as (manifest_id, label, claim_id) rows."""
    t = load_tables(spark, source_dir)
    return manifests.manifest_rows(t.label_manifests).select("manifest_id", "label", "claim_id")


def export_manifest(t: Tables, standard: str, path: str) -> DataFrame:
    """Write one standard's merged label set as a manifest folder and read it back.

    Raises if the copy read back differs from the set computed directly.
    """
    label_set = labels.claim_label_set(t.claim_labels, standard)
    manifests.write_label_manifest(label_set, path)
    written = manifests.read_label_manifest(t.spark, path)
    differences = written.exceptAll(label_set).union(label_set.exceptAll(written)).limit(1).count()
    if differences:
        raise RuntimeError(f"manifest at {path} does not match the label set it was written from")
    return written


def export_label_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest standard's merged label set written as a manifest folder, read back and checked."""
    t = load_tables(spark, source_dir)
    return export_manifest(t, busiest_standard(t), output_dir(spark, "label-manifest"))


def complete_label_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spreadsheet label rows that have both a publication number and a claim number."""
    t = load_tables(spark, source_dir)
    return sheets.complete_label_sheet_rows(t.label_sheets)


def resolve_and_set_aside(t: Tables, unresolved_path: str) -> DataFrame:
    """Resolve sheet rows to claim ids and write the rows that found none for review."""
    resolved = sheets.resolve_claim_ids(t.label_sheets, t.patents, t.patent_claims)
    write_parquet(sheets.unresolved_rows(resolved), unresolved_path)
    return resolved


def resolve_claim_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete spreadsheet rows with their matching claim ids; rows matching none are written aside."""
    t = load_tables(spark, source_dir)
    return resolve_and_set_aside(t, output_dir(spark, "unresolved-sheet-rows"))


def label_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved spreadsheet claim ids gathered into one sorted list per class."""
    t = load_tables(spark, source_dir)
    return manifests.label_lists(sheets.build_label_set(t.label_sheets, t.patents, t.patent_claims))


def build_and_save_label_set(t: Tables, manifest_path: str) -> DataFrame:
    """Resolve sheet rows to claims and save the claim ids by class as a manifest folder.

    Returns the resolved rows; the manifest holds (claim_id, label) with label 1 for the
    positives sheet and 0 for the negatives sheet, duplicates kept.
    """
    label_set = sheets.build_label_set(t.label_sheets, t.patents, t.patent_claims)
    as_manifest = label_set.select("claim_id", (F.col("label") == F.lit("TRUE POSITIVES")).cast("int").alias("label"))
    manifests.write_label_manifest(as_manifest, manifest_path)
    return label_set


def build_label_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spreadsheet label rows resolved to claim ids, saved as a manifest folder by class."""
    t = load_tables(spark, source_dir)
    return build_and_save_label_set(t, output_dir(spark, "sheet-label-set"))


def import_label_sheets(t: Tables, paths: dict[str, str], folder: str) -> DataFrame:
    """Read exported label sheets, save the manifest of their claim ids, and report per sheet
    what was lost on the way.

    ``paths`` maps each sheet name to its CSV export. Below ``folder``, ``manifest`` holds the
    claim ids by class, ``incomplete`` and ``unmatched`` the rows set aside for review.
    """
    rows = sheets.read_label_sheets(t.spark, paths)
    write_parquet(rows.where("publication_number IS NULL OR claim_number IS NULL"), f"{folder}/incomplete")
    write_parquet(sheets.resolve_claim_ids(rows, t.patents, t.patent_claims), f"{folder}/resolved")
    resolved = t.spark.read.parquet(f"{folder}/resolved")
    write_parquet(sheets.unresolved_rows(resolved), f"{folder}/unmatched")
    found = resolved.where("claim_id IS NOT NULL")
    manifests.write_label_manifest(found.select("claim_id", (F.col("sheet") == F.lit(POSITIVE_SHEET)).alias("label")), f"{folder}/manifest")
    return sheets.sheet_report(rows, resolved)


def publication_suggestions(spark: SparkSession, source_dir: str, most: int = 2) -> DataFrame:
    """The patents probably meant by sheet rows whose publication number matches none."""
    t = load_tables(spark, source_dir)
    return label_repair.publication_suggestions(t.label_sheets, t.patents, t.patent_claims, most)


def next_claims_to_label(spark: SparkSession, source_dir: str, budget: int = 500, seed: int = 42) -> DataFrame:
    """The busiest standard's scored but unlabelled claims whose labels would tell most."""
    t = load_tables(spark, source_dir)
    return label_repair.next_claims_to_label(t.jobs, t.job_results, t.patent_claims, t.claim_labels, busiest_standard(t), budget, seed)


# --- reference SQL ------------------------------------------------------------------

# Every lost number is compared with every patent's here.
PUBLICATION_SUGGESTIONS_SQL = r"""
WITH numbers AS (
  SELECT DISTINCT publication_number AS suggestion, nullif(regexp_replace(upper(publication_number), '[^\p{L}\p{Nd}]', '', 'g'), '') AS stored
  FROM patents WHERE publication_number IS NOT NULL
),
lost AS (
  SELECT publication_number, nullif(regexp_replace(upper(publication_number), '[^\p{L}\p{Nd}]', '', 'g'), '') AS read, count(*) AS n_rows
  FROM label_sheets WHERE publication_number NOT IN (SELECT suggestion FROM numbers) GROUP BY publication_number
),
near AS (
  SELECT publication_number, suggestion, levenshtein(read, stored) AS distance FROM lost JOIN numbers ON levenshtein(read, stored) <= 2
  QUALIFY rank() OVER (PARTITION BY publication_number ORDER BY levenshtein(read, stored)) = 1
)
SELECT publication_number, suggestion, distance::INT AS distance, n_rows,
       (SELECT count(*) FROM label_sheets s WHERE s.publication_number = lost.publication_number AND EXISTS (
          SELECT 1 FROM patents p JOIN patent_claims c ON c.patent_id = p.id
          WHERE p.publication_number = near.suggestion AND c.number_in_patent = s.claim_number)) AS n_resolved
FROM lost LEFT JOIN near USING (publication_number)"""

BINARY_LABELS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT claim_id, expected_essentiality AS label FROM claim_labels
WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)"""

MERGE_LABEL_SETS_SQL = """
SELECT claim_id, standard, max(expected_essentiality) AS label, count(*) AS n_rows,
       max(expected_essentiality) <> min(expected_essentiality) AS conflicting
FROM claim_labels WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1)
GROUP BY claim_id, standard"""

PROJECT_LABELS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)
  AND claim_id IN (
    SELECT c.id FROM patent_claims c WHERE c.patent_id IN (
      SELECT pp.patent_id FROM project_patents pp JOIN projects p ON p.id = pp.project_id
      WHERE p.name = (SELECT project FROM scope) AND p.organization_id = (SELECT org FROM scope)))
GROUP BY claim_id"""

LABEL_CONFLICTS_SQL = """
WITH per_value AS (
  SELECT claim_id, standard, expected_essentiality AS v, count(*) AS n FROM claim_labels GROUP BY ALL
),
per_pair AS (
  SELECT claim_id, standard, sum(n) AS n_rows,
         coalesce(sum(n) FILTER (WHERE v = 1), 0) AS n_positive,
         coalesce(sum(n) FILTER (WHERE v = 0), 0) AS n_negative,
         coalesce(sum(n) FILTER (WHERE v IS NULL OR v NOT IN (0, 1)), 0) AS n_other,
         max(n) AS most_repeats
  FROM per_value GROUP BY claim_id, standard
)
SELECT claim_id, standard, n_rows, n_positive, n_negative, n_other FROM per_pair
WHERE (n_positive > 0 AND n_negative > 0) OR most_repeats > 1 OR n_other > 0"""

UNSCORED_LABELLED_CLAIMS_SQL = """
WITH labels AS (
  SELECT claim_id, standard, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1) GROUP BY claim_id, standard
)
SELECT l.claim_id, l.standard, l.label,
       EXISTS (SELECT 1 FROM jobs j WHERE j.claim_id = l.claim_id) AS has_jobs,
       EXISTS (SELECT 1 FROM patent_claims c WHERE c.id = l.claim_id) AS known_claim
FROM labels l
WHERE NOT EXISTS (
  SELECT 1 FROM jobs j JOIN job_results r ON r.job_id = j.id WHERE j.claim_id = l.claim_id AND r.standard = l.standard)"""

READ_LABEL_MANIFEST_SQL = """
SELECT manifest_id, 1 AS label, unnest(true_positives) AS claim_id FROM label_manifests
UNION ALL
SELECT manifest_id, 0 AS label, unnest(true_negatives) AS claim_id FROM label_manifests"""

EXPORT_LABEL_MANIFEST_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1) GROUP BY claim_id"""

COMPLETE_LABEL_SHEET_ROWS_SQL = """
SELECT sheet, publication_number, claim_number FROM label_sheets
WHERE publication_number IS NOT NULL AND claim_number IS NOT NULL"""

RESOLVE_CLAIM_IDS_SQL = """
SELECT s.sheet, s.publication_number, s.claim_number, c.id AS claim_id
FROM label_sheets s
LEFT JOIN (patents p JOIN patent_claims c ON c.patent_id = p.id)
  ON p.publication_number = s.publication_number AND c.number_in_patent = s.claim_number
WHERE s.publication_number IS NOT NULL AND s.claim_number IS NOT NULL"""

BUILD_LABEL_SET_SQL = """
SELECT s.sheet AS label, c.id AS claim_id, s.publication_number, s.claim_number
FROM label_sheets s
JOIN patents p ON p.publication_number = s.publication_number
JOIN patent_claims c ON c.patent_id = p.id AND c.number_in_patent = s.claim_number"""

LABEL_LISTS_SQL = f"""
WITH resolved AS ({BUILD_LABEL_SET_SQL}),
classes AS (SELECT 'TRUE POSITIVES' AS label UNION ALL SELECT 'TRUE NEGATIVES')
SELECT c.label, coalesce(list_sort(list(r.claim_id) FILTER (WHERE r.claim_id IS NOT NULL)), []) AS claim_ids,
       count(r.claim_id) AS n_ids
FROM classes c LEFT JOIN resolved r USING (label) GROUP BY c.label"""
