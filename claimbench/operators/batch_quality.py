"""How reliable scoring batches are where nothing is labelled, from how they agree on the same claims.

Expectation maximisation with batches as raters: a claim's probability of being essential follows from its
votes and the batches' reliability, and this from those probabilities. Claims with the same votes from
the same batches are one row, so a round reads patterns instead of claims, and only sums per
batch reach the driver. Every third round starts from where the last two were heading, which reaches the
same estimates in a fraction of the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.scoring import add_prediction
from claimbench.operators.selection import latest_per_key, result_candidates
from claimbench.session import stored

#: No estimate moves by more than this in the last round; most rounds; plain rounds before any is skipped.
SETTLED, ROUNDS, PLAIN = 1e-6, 600, 6

#: Estimates of a standard: its prevalence under the key None, and (sensitivity, specificity) per batch.
Estimates = dict[str, dict[str | None, np.ndarray]]
SUMS = "standard string, batch_id string, essential double, right_essential double, other double, right_other double, n long"


def vote_patterns(jobs: DataFrame, results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(standard, batches, votes, n): how many claims got these votes from these batches, two at least.

    A batch votes with the prediction of its latest job on the claim.
    """
    jobs = jobs.where(F.col("batch_id").isNotNull() & F.col("claim_id").isNotNull())
    latest = latest_per_key(result_candidates(jobs, results, non_null_standard=True), ["claim_id", "standard", "batch_id"])
    votes = add_prediction(latest, threshold).groupBy("claim_id", "standard").agg(F.array_sort(F.collect_list(F.struct("batch_id", "prediction"))).alias("votes"))
    patterns = votes.where(F.size("votes") > 1).groupBy("standard", "votes").agg(F.count("*").alias("n"))
    return patterns.select("standard", F.col("votes.batch_id").alias("batches"), F.col("votes.prediction").alias("votes"), "n")


def next_estimates(patterns: DataFrame, now: Estimates | None) -> tuple[Estimates, dict[tuple[str, str], int]]:
    """(new estimates, votes of each batch) after one round from ``now``; without it, from the share of positive votes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for standard, raters, votes, n in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None:
                    t = sum(votes) / len(votes)
                else:
                    known = now[standard]
                    odds = np.log(known[None][0] / (1 - known[None][0]))
                    for rater, vote in zip(raters, votes):
                        sensitivity, specificity = known[rater]
                        odds += np.log(sensitivity / (1 - specificity)) if vote else np.log((1 - sensitivity) / specificity)
                    t = 1 / (1 + np.exp(-odds))
                for rater, vote in [(None, 1), *zip(raters, votes)]:
                    total = sums.setdefault((standard, rater), np.zeros(5))
                    total += n * np.array([t, t * vote, 1 - t, (1 - t) * (1 - vote), 1])
        rows = [(*key, *total[:4].tolist(), int(total[4])) for key, total in sums.items()]
        names = ["standard", "batch_id", "essential", "right_essential", "other", "right_other", "n"]
        kinds = [pa.string(), pa.string(), *[pa.float64()] * 4, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    summed = patterns.mapInArrow(read, SUMS).groupBy("standard", "batch_id").agg(*[F.sum(c).alias(c) for c in ("essential", "right_essential", "other", "right_other", "n")])
    found, counts = {}, {}
    for r in summed.collect():
        if r["batch_id"] is None:
            found.setdefault(r["standard"], {})[None] = np.array([r["essential"] / r["n"]])
        else:
            found.setdefault(r["standard"], {})[r["batch_id"]] = np.array([(r["right_essential"] + 1) / (r["essential"] + 2), (r["right_other"] + 1) / (r["other"] + 2)])
            counts[r["standard"], r["batch_id"]] = r["n"]
    return found, counts


def ahead(last: list[Estimates]) -> Estimates:
    """Where three successive estimates are heading, per standard."""
    out = {}
    for standard, newest in last[2].items():
        keys = list(newest)
        # On the scale of log odds, every step stays between 0 and 1.
        a, b, c = (np.concatenate([x[standard][k] for k in keys]).clip(1e-12, 1 - 1e-12) for x in last)
        a, b, c = (np.log(x / (1 - x)) for x in (a, b, c))
        first, bend = b - a, (c - b) - (b - a)
        length = np.linalg.norm(first) / max(np.linalg.norm(bend), 1e-12)
        length = min(max(length, 1.0), 16.0)
        values = 1 / (1 + np.exp(-(a + 2 * length * first + length**2 * bend)))
        out[standard] = dict(zip(keys, np.split(values, np.cumsum([len(newest[k]) for k in keys])[:-1])))
    return out


def batch_reliability(jobs: DataFrame, results: DataFrame, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Estimated sensitivity and specificity of each batch, and the prevalence of essential claims, per standard.

    n_claims counts the claims that the batch and another one scored. A working table is written below ``folder``.
    """
    patterns = stored(vote_patterns(jobs, results, threshold), f"{folder}/patterns")
    now, counts = next_estimates(patterns, None)
    last = [now]
    for step in range(ROUNDS):
        new, _ = next_estimates(patterns, now)
        if all(np.abs(new[s][k] - now[s][k]).max() <= SETTLED for s in new for k in new[s]):
            break
        last = [*last, new][-3:]
        now = new
        if step >= PLAIN and len(last) == 3:
            now = ahead(last)
            last = [now]
    else:
        raise RuntimeError("the estimates did not settle")
    rows = [(s, b, n, *map(float, new[s][b]), float(new[s][None][0])) for (s, b), n in counts.items()]
    return patterns.sparkSession.createDataFrame(rows, "standard string, batch_id string, n_claims long, sensitivity double, specificity double, prevalence double")
