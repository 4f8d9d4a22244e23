"""Parameters of an evaluation and the defaults a scheduled run uses.

A scheduled run evaluates the busiest benchmark: the usable benchmark project name with the
most patent memberships in its organization, against the standard with the most scoring
results. Both are found with one small aggregate each, so a run needs no hand-entered
ids. The period defaults to all of 2025 and 2026 up to 15 December 2026.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.sources.tables import Tables

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 12, 15)
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Scope:
    """What to evaluate and how.

    ``start`` and ``end`` bound job creation, both inclusive; a plain end date means
    00:00 UTC of that day. ``limit`` > 0 samples that many labelled claims and then keeps
    the first ``limit`` selected claims in claim id order; ``balance`` downsamples the
    larger class after jobs are selected.
    """

    organization: str
    project: str
    standard: str
    start: dt.date | dt.datetime = DEFAULT_START
    end: dt.date | dt.datetime = DEFAULT_END
    batch_id: str | None = None
    independent_only: bool = True
    first_claim_only: bool = False
    limit: int = 0
    balance: bool = False
    threshold: float = DEFAULT_THRESHOLD
    seed: int = DEFAULT_SEED

    def with_(self, **changes) -> Scope:
        return replace(self, **changes)


# The busiest benchmark project, as SQL over the source tables (same rule as below).
BUSIEST_BENCHMARK_SQL = """
SELECT p.organization_id AS organization_id, p.name AS name
FROM projects p JOIN project_patents pp ON pp.project_id = p.id
WHERE p.is_benchmark AND p.name IS NOT NULL AND p.name <> '' AND p.organization_id IS NOT NULL
GROUP BY p.organization_id, p.name
ORDER BY count(*) DESC, p.organization_id, p.name
LIMIT 1
"""

# The standard with the most result rows, as SQL.
BUSIEST_STANDARD_SQL = """
SELECT standard FROM job_results WHERE standard IS NOT NULL
GROUP BY standard ORDER BY count(*) DESC, standard LIMIT 1
"""

# The two batches with the most jobs, busiest first, as SQL.
BUSIEST_BATCHES_SQL = """
SELECT batch_id, row_number() OVER (ORDER BY count(*) DESC, batch_id) AS batch_rank
FROM jobs WHERE batch_id IS NOT NULL GROUP BY batch_id
ORDER BY batch_rank LIMIT 2
"""


def busiest_benchmark(t: Tables) -> tuple[str, str]:
    """(organization_id, name) of the usable benchmark project name with most memberships."""
    projects = t.projects.where(
        F.coalesce(F.col("is_benchmark"), F.lit(False))
        & F.col("name").isNotNull()
        & (F.col("name") != "")
        & F.col("organization_id").isNotNull()
    ).select(F.col("id").alias("project_id"), "organization_id", "name")
    counts = t.project_patents.select("project_id").join(projects, "project_id").groupBy("organization_id", "name").count()
    row = counts.orderBy(F.col("count").desc(), "organization_id", "name").first()
    if row is None:
        raise ValueError("no benchmark project has memberships")
    return row["organization_id"], row["name"]


def busiest_standard(t: Tables) -> str:
    row = (
        t.job_results.where(F.col("standard").isNotNull())
        .groupBy("standard")
        .count()
        .orderBy(F.col("count").desc(), "standard")
        .first()
    )
    if row is None:
        raise ValueError("no result has a standard")
    return row["standard"]


def busiest_batches(t: Tables, n: int = 2) -> list[str]:
    rows = t.jobs.where(F.col("batch_id").isNotNull()).groupBy("batch_id").count().orderBy(F.col("count").desc(), "batch_id").limit(n).collect()
    return [r["batch_id"] for r in rows]


def default_scope(t: Tables, **choices) -> Scope:
    """The scope of a run: ``choices`` are fields of ``Scope``; what they leave open comes from
    the data. A project needs its organization, since other organizations may use its name."""
    if ("organization" in choices) != ("project" in choices):
        raise ValueError("give organization and project together")
    if "project" not in choices:
        choices["organization"], choices["project"] = busiest_benchmark(t)
    if "standard" not in choices:
        choices["standard"] = busiest_standard(t)
    return Scope(**choices)


# Common table expressions of the default parameters: the busiest benchmark (org,
# project), the busiest standard (standard) and the default period (t0, t1), as SQL.
SCOPE_CTES_SQL = f"""
bench AS ({BUSIEST_BENCHMARK_SQL}),
std AS ({BUSIEST_STANDARD_SQL}),
scope AS (
  SELECT bench.organization_id AS org, bench.name AS project, std.standard AS standard,
         TIMESTAMPTZ '{DEFAULT_START.isoformat()} 00:00:00+00' AS t0,
         TIMESTAMPTZ '{DEFAULT_END.isoformat()} 00:00:00+00' AS t1
  FROM bench, std
)"""
