"""How the figures came about: evaluations as of each month, and the dates on which quality changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.labels import merged_labels
from claimbench.operators.metrics import confusion_counts, metrics_from_counts
from claimbench.operators.scoring import add_prediction, scored_claims
from claimbench.operators.selection import latest_per_key, result_candidates

CELLS = ("tp", "tn", "fp", "fn")


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def metrics_as_of(jobs: DataFrame, results: DataFrame, claim_labels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The nine figures per standard as they stood at the end of each month.

    A claim's latest job of a month counts from then until the next month that brings it another
    job. So each such job adds its outcome in one month and takes it back in another, and running sums
    over these changes give every month's counts: each job is read once, however many months there are.
    Jobs without a creation time never count. Months without new jobs repeat the figures before.
    """
    dated = result_candidates(jobs.where(F.col("created_at").isNotNull()), results, non_null_standard=True)
    dated = dated.withColumn("month", F.trunc(utc_day("created_at"), "month"))
    latest = latest_per_key(dated, ["claim_id", "standard", "month"]).select("claim_id", "standard", "month", "essentiality_likelihood")
    following = F.lead("month").over(Window.partitionBy("claim_id", "standard").orderBy("month"))
    scored = add_prediction(latest.withColumn("until", following).join(merged_labels(claim_labels), ["claim_id", "standard"]), threshold)

    # From here on there is one row per standard, first month and last month.
    counts = confusion_counts(scored, ["standard", "month", "until"])
    change = F.explode(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("change")
    changes = counts.select("standard", *CELLS, change).where("change.month IS NOT NULL")
    changes = changes.groupBy("standard", F.col("change.month").alias("month")).agg(*[F.sum(F.col(c) * F.col("change.sign")).alias(c) for c in CELLS])

    last = dated.agg(F.max("month").alias("last"))
    first = changes.groupBy("standard").agg(F.min("month").alias("first"))
    months = first.join(last, F.lit(True)).select("standard", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("standard").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(changes, ["standard", "month"], "left").select("standard", "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in CELLS])
    return metrics_from_counts(totals, ["standard", "month"])


def best_periods(n: np.ndarray, right: np.ndarray) -> list[int]:
    """Where each period begins if days with ``n`` claims, ``right`` of them judged rightly, are divided best.

    A period costs twice its negative log-likelihood at its own accuracy, and each after the first
    twice the log of the number of days. Ties go to fewer periods, then to earlier changes.
    """
    days = len(n)
    n_before, right_before = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, right))
    best = [(0.0, [])]
    for end in range(1, days + 1):
        total, good = n_before[end] - n_before[:end], right_before[end] - right_before[:end]
        bad = total - good
        cost = -2 * (good * np.log(np.where(good > 0, good / total, 1)) + bad * np.log(np.where(bad > 0, bad / total, 1)))
        cost += np.array([c for c, _ in best]) + np.where(np.arange(end) > 0, 2 * np.log(days), 0)
        # Sums in another order may differ in their last digits.
        tied = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + abs(cost.min())))
        best.append((float(cost.min()), min((best[i][1] + [int(i)] for i in tied), key=lambda x: (len(x), x))))
    return best[days][1]


def quality_change_points(jobs: DataFrame, results: DataFrame, claim_labels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per standard, periods of days over which the share of right predictions stayed the same.

    Each day is measured on its own jobs. What is divided are counts per day, a few hundred rows a year and
    standard, so one task per standard finds the exact best division.
    """
    jobs = jobs.where(F.col("created_at").isNotNull())
    scored = scored_claims(jobs, results, claim_labels, group_by=[utc_day("created_at")], threshold=threshold)
    daily = scored.groupBy("standard", F.col("group_0").alias("day")).agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("n_right"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        begins = best_periods(days["n"].to_numpy(), days["n_right"].to_numpy())
        period = np.searchsorted(begins, np.arange(len(days)), side="right")
        found = days.groupby(period).agg(standard=("standard", "first"), first_day=("day", "first"), last_day=("day", "last"), n_scored=("n", "sum"), n_right=("n_right", "sum"))
        found["accuracy"] = found["n_right"] / found["n_scored"]
        return found.assign(change=found["accuracy"].diff())

    periods = daily.groupBy("standard").applyInPandas(divide, "standard string, first_day date, last_day date, n_scored long, n_right long, accuracy double, change double")
    return periods.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
