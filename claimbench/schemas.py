"""Declared schemas of the source tables and of the records the library produces.

Ids are lower-case UUID text, the standard is text, the essentiality score is a number
held as text (it is parsed by ``functions.scores``), and all timestamps are instants in
UTC with microsecond precision.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROJECTS = _struct(("id", S), ("name", S), ("organization_id", S), ("is_benchmark", B), ("created_at", TS))
PATENTS = _struct(("id", S), ("publication_number", S))
PATENT_CLAIMS = _struct(("id", S), ("patent_id", S), ("number_in_patent", L), ("text", S), ("is_independent", B))
PROJECT_PATENTS = _struct(("id", S), ("project_id", S), ("patent_id", S))
JOBS = _struct(("id", S), ("claim_id", S), ("project_patent_id", S), ("batch_id", S), ("created_at", TS))
JOB_RESULTS = _struct(
    ("job_id", S),
    ("standard", S),
    ("essentiality_likelihood", S),
    ("essentiality_reasoning", S),
    ("implementation_likelihood", D),
    ("implementation_reasoning", S),
)
CLAIM_LABELS = _struct(("claim_id", S), ("standard", S), ("expected_essentiality", I))
LABEL_SHEETS = _struct(("sheet", S), ("publication_number", S), ("claim_number", L))
LABEL_MANIFESTS = _struct(
    ("manifest_id", S),
    ("name", S),
    ("true_positives", T.ArrayType(S, True)),
    ("true_negatives", T.ArrayType(S, True)),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "project_patents": PROJECT_PATENTS,
    "patents": PATENTS,
    "patent_claims": PATENT_CLAIMS,
    "jobs": JOBS,
    "job_results": JOB_RESULTS,
    "claim_labels": CLAIM_LABELS,
    "label_sheets": LABEL_SHEETS,
    "label_manifests": LABEL_MANIFESTS,
}

# The seven relational tables every evaluation reads.
RELATIONAL_TABLES = ("projects", "project_patents", "patents", "patent_claims", "jobs", "job_results", "claim_labels")

# Sheet names of a label workbook: ground-truth positives and negatives.
POSITIVE_SHEET = "TRUE POSITIVES"
NEGATIVE_SHEET = "TRUE NEGATIVES"

JOB_RECORD = _struct(
    ("job_uuid", S),
    ("claim_uuid", S),
    ("publication_number", S),
    ("job_created_at", TS),
    ("claim_number", L),
    ("claim_text", S),
    ("is_independent", B),
    ("standard", S),
    ("essentiality_likelihood", S),
    ("essentiality_reasoning", S),
    ("implementation_likelihood", D),
    ("implementation_reasoning", S),
)
# Fields a job record cannot do without, in the order they are reported.
REQUIRED_JOB_FIELDS = ("job_uuid", "claim_uuid", "publication_number", "job_created_at", "claim_number")

METRICS = _struct(
    ("total_records", L),
    ("precision", D),
    ("recall", D),
    ("f1", D),
    ("accuracy", D),
    ("tp", L),
    ("tn", L),
    ("fp", L),
    ("fn", L),
)
METRIC_COLUMNS = tuple(f.name for f in METRICS.fields)

SCORED_ROW = _struct(("job_id", S), ("claim_id", S), ("essentiality_likelihood", D), ("label", I), ("prediction", I))
