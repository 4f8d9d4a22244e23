"""Row filters: project scope, benchmark listing, creation period, batch, standard, claim kind.

Every filter is a plain ``where`` on scan columns, so Catalyst pushes it into the Parquet
scan (or the JDBC query) and prunes the columns nobody reads.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scope_project(projects: DataFrame, organization: str, name: str) -> DataFrame:
    """Projects named exactly ``name`` (case and blanks count) in ``organization``."""
    return projects.where((F.col("name") == F.lit(name)) & (F.col("organization_id") == F.lit(organization)))


def benchmark_projects(projects: DataFrame, organization: str) -> DataFrame:
    """Benchmark projects of an organization with a usable name.

    ``is_benchmark`` must be true (null is not), the name neither null nor empty; a name of
    blanks only is kept.
    """
    return projects.where(
        (F.col("organization_id") == F.lit(organization))
        & F.coalesce(F.col("is_benchmark"), F.lit(False))
        & F.col("name").isNotNull()
        & (F.col("name") != F.lit(""))
    )


def ranked_benchmarks(projects: DataFrame, organization: str, k: int | None = None) -> DataFrame:
    """Usable benchmark projects newest first (null creation time first, then id), ranked
    from 1; ``k`` keeps the first k. The project table is small and does not grow with the
    scoring data, so one ordered window over it is cheap."""
    order = Window.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())
    ranked = benchmark_projects(projects, organization).select(
        F.row_number().over(order).cast("int").alias("rank"), "id", "name", "created_at"
    )
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(k)))
    return ranked


def _epoch_micros(value: dt.date | dt.datetime | str) -> int:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value) if ("T" in value or ":" in value) else dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
    return (value - dt.date(1970, 1, 1)).days * 86_400_000_000


def instant(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp literal; a plain date means 00:00:00 UTC of that day, and a datetime
    without a zone is read as UTC. Built from epoch microseconds, so the session time zone
    does not matter."""
    return F.timestamp_micros(F.lit(_epoch_micros(value)))


def filter_created(df: DataFrame, start, end, column: str = "created_at") -> DataFrame:
    """Rows created from ``start`` to ``end``, both ends inclusive.

    A plain end date means midnight at the start of that day, so the rest of that day is
    left out. Null creation times never match.
    """
    return df.where(F.col(column).between(instant(start), instant(end)))


def filter_batch(jobs: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Jobs of one batch; ``None`` or empty text keeps every job, null batches included."""
    if not batch_id:
        return jobs
    return jobs.where(F.col("batch_id") == F.lit(batch_id))


def filter_standard(results: DataFrame, standard: str | None = None) -> DataFrame:
    """Result rows of one standard; ``None`` or empty text keeps every row."""
    if not standard:
        return results
    return results.where(F.col("standard") == F.lit(standard))


def filter_independent(claims: DataFrame, column: str = "is_independent") -> DataFrame:
    """Claims marked independent; false and unknown are left out."""
    return claims.where(F.col(column) == F.lit(True))


def filter_first_claim(claims: DataFrame, column: str = "number_in_patent") -> DataFrame:
    """Claims numbered 1 in their patent (not the lowest-numbered claim)."""
    return claims.where(F.col(column) == F.lit(1))


def filter_claim_kind(
    claims: DataFrame,
    independent_only: bool = False,
    first_claim_only: bool = False,
    independent_column: str = "is_independent",
    number_column: str = "number_in_patent",
) -> DataFrame:
    if independent_only:
        claims = filter_independent(claims, independent_column)
    if first_claim_only:
        claims = filter_first_claim(claims, number_column)
    return claims
