"""Labelled spreadsheet rows: reading, completeness and resolution to claim ids.

A label workbook has a ``TRUE POSITIVES`` and a ``TRUE NEGATIVES`` sheet of (publication
number, claim number) rows. Spark has no workbook reader, so sheets are read from CSV
exports (one file or folder per sheet) or taken from a table of sheet rows. Matching is
exact text equality: a lower-case, padded or hyphenated publication number matches
nothing, and is reported rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.schemas import NEGATIVE_SHEET, POSITIVE_SHEET

SHEET_COLUMNS = ("sheet", "publication_number", "claim_number")


def read_label_sheets(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read CSV exports of the sheets, tag each row with its sheet name and stack them.

    ``paths`` maps a sheet name (``TRUE POSITIVES`` or ``TRUE NEGATIVES``) to a CSV file
    or folder with ``publication_number`` and ``claim_number`` header columns. Cells may hold
    quotes (doubled), commas and line breaks, and come back unchanged; an empty cell is null.
    """
    if not set(paths) <= {POSITIVE_SHEET, NEGATIVE_SHEET}:
        raise ValueError(f"sheets are named {POSITIVE_SHEET!r} and {NEGATIVE_SHEET!r}")
    schema = "publication_number string, claim_number bigint"
    reader = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n")
    positives, negatives = (reader.csv(paths[sheet]) if sheet in paths else spark.createDataFrame([], schema) for sheet in (POSITIVE_SHEET, NEGATIVE_SHEET))
    return union_label_sheets(positives, negatives)


def union_label_sheets(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Stack the two sheets as (sheet, publication_number, claim_number), repeats kept."""
    pos = positives.select(F.lit(POSITIVE_SHEET).alias("sheet"), "publication_number", "claim_number")
    neg = negatives.select(F.lit(NEGATIVE_SHEET).alias("sheet"), "publication_number", "claim_number")
    return pos.unionByName(neg)


def complete_label_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Rows with both a publication number and a claim number; empty text is present."""
    return sheets.where(F.col("publication_number").isNotNull() & F.col("claim_number").isNotNull()).select(*SHEET_COLUMNS)


def _publication_claims(patents: DataFrame, claims: DataFrame, sheets: DataFrame) -> DataFrame:
    """(publication_number, number_in_patent, claim_id) for publications named in sheets."""
    pubs = patents.join(sheets.select("publication_number").distinct(), "publication_number", "left_semi")
    pubs = pubs.select(F.col("id").alias("patent_id"), "publication_number")
    c = claims.select(F.col("id").alias("claim_id"), "patent_id", "number_in_patent")
    return pubs.join(c, "patent_id").select("publication_number", "number_in_patent", "claim_id")


def resolve_claim_ids(sheets: DataFrame, patents: DataFrame, claims: DataFrame) -> DataFrame:
    """Complete sheet rows with every matching claim id, and a null id for rows that match
    none. Repeated rows, patents sharing a publication number and claims loaded twice all
    multiply rows."""
    complete = complete_label_sheet_rows(sheets)
    matches = _publication_claims(patents, claims, complete)
    cond = (complete["publication_number"] == matches["publication_number"]) & (complete["claim_number"] == matches["number_in_patent"])
    return complete.join(matches, cond, "left").select(
        complete["sheet"], complete["publication_number"], complete["claim_number"], matches["claim_id"]
    )


def build_label_set(sheets: DataFrame, patents: DataFrame, claims: DataFrame) -> DataFrame:
    """(label, claim_id, publication_number, claim_number) for every sheet row and matched
    claim; the label is the sheet name. Unmatched rows vanish, nothing is deduplicated."""
    resolved = resolve_claim_ids(sheets, patents, claims).where(F.col("claim_id").isNotNull())
    return resolved.select(F.col("sheet").alias("label"), "claim_id", "publication_number", "claim_number")


def unresolved_rows(resolved: DataFrame) -> DataFrame:
    """Sheet rows that found no claim, for review."""
    return resolved.where(F.col("claim_id").isNull()).select(*SHEET_COLUMNS)


def sheet_labels(label_set: DataFrame) -> DataFrame:
    """(claim_id, label): 1 if any of the claim's rows is on the positives sheet, else 0."""
    return label_set.groupBy("claim_id").agg(F.max((F.col("label") == F.lit(POSITIVE_SHEET)).cast("int")).alias("label"))


def sheet_report(sheets: DataFrame, resolved: DataFrame) -> DataFrame:
    """What became of each sheet's rows: read, incomplete, matching no claim, and the claim ids
    found (all, distinct, and distinct under both sheets). Both sheets always have a row."""

    def of(sheet: str, *conditions):
        condition = F.col("sheet") == F.lit(sheet)
        for c in conditions:
            condition = condition & c
        return F.count_if(condition)

    names = {"p": POSITIVE_SHEET, "n": NEGATIVE_SHEET}
    incomplete = F.col("publication_number").isNull() | F.col("claim_number").isNull()
    rows = sheets.agg(
        *[of(sheet).alias(f"rows_{k}") for k, sheet in names.items()],
        *[of(sheet, incomplete).alias(f"incomplete_{k}") for k, sheet in names.items()],
    )
    per_claim = resolved.groupBy("claim_id").agg(*[of(sheet).alias(k) for k, sheet in names.items()])
    found = F.col("claim_id").isNotNull()
    claims = per_claim.agg(
        *[F.coalesce(F.sum(F.when(~found, F.col(k))), F.lit(0)).alias(f"unmatched_{k}") for k in names],
        *[F.coalesce(F.sum(F.when(found, F.col(k))), F.lit(0)).alias(f"ids_{k}") for k in names],
        *[F.count_if(found & (F.col(k) > 0)).alias(f"claims_{k}") for k in names],
        F.count_if(found & (F.col("p") > 0) & (F.col("n") > 0)).alias("in_both"),
    )
    report = F.array(
        *[
            F.struct(
                F.lit(sheet).alias("label"),
                *[F.col(f"{c}_{k}").alias(f"n_{c}") for c in ("rows", "incomplete", "unmatched", "ids", "claims")],
                F.col("in_both").alias("n_in_both"),
            )
            for k, sheet in names.items()
        ]
    )
    # Both sides are aggregates of one row.
    return rows.join(claims, F.lit(True)).select(F.inline(report))
