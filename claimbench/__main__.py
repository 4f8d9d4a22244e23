"""Run one job over a folder of source tables and write its result as Parquet.

    spark-submit --py-files claimbench.zip claimbench/__main__.py evaluate_project /data/claims /data/out/evaluation
    python -m claimbench --list

Each job is a function of ``(spark, source_dir)`` from ``claimbench.plans`` or
``claimbench.streaming`` that uses the data-derived defaults of ``plans.defaults``. Evaluation
jobs also take what to evaluate:

    python -m claimbench run_evaluation /data/claims /data/out/run --organization o1 --project P --standard S --balance
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import sys

from claimbench.plans import catalogue, claim_texts, coverage, evaluation, labelling, manifests, measurement, reliability, review, selection, trends
from claimbench.plans.defaults import Scope
from claimbench.session import build_session
from claimbench.streaming import latest_scores

MODULES = (selection, labelling, measurement, review, catalogue, evaluation, coverage, reliability, manifests, claim_texts, trends, latest_scores)


def jobs() -> dict:
    """Public functions of (spark, source_dir) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_have_defaults = all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and extra_have_defaults:
                found[name] = fn
    return found


def takes_choices(job) -> bool:
    """Whether a job lets the caller choose what to evaluate."""
    return any(p.kind is p.VAR_KEYWORD for p in inspect.signature(job).parameters.values())


def add_choices(parser: argparse.ArgumentParser) -> None:
    """Options named after the fields of ``plans.defaults.Scope``; those not given are left out."""
    group = parser.add_argument_group("what to evaluate", "for evaluation jobs; by default the busiest benchmark and standard, up to today")
    for name in ("organization", "project", "standard"):
        group.add_argument(f"--{name}", default=argparse.SUPPRESS)
    group.add_argument("--batch", dest="batch_id", default=argparse.SUPPRESS)
    for name in ("start", "end"):
        group.add_argument(f"--{name}", type=dt.date.fromisoformat, default=argparse.SUPPRESS, help="date of job creation, 00:00 UTC")
    for name in ("limit", "seed"):
        group.add_argument(f"--{name}", type=int, default=argparse.SUPPRESS)
    group.add_argument("--threshold", type=float, default=argparse.SUPPRESS)
    group.add_argument("--dependent-too", dest="independent_only", action="store_false", default=argparse.SUPPRESS)
    group.add_argument("--first-claim-only", action="store_true", default=argparse.SUPPRESS)
    group.add_argument("--balance", action="store_true", default=argparse.SUPPRESS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimbench", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder of <table>.parquet source tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (overwritten)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", action="store_true", help="print the result instead of writing it")
    add_choices(parser)
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source_dir or not (args.output or args.show):
        parser.error("give a known job, a source folder and an output folder (or --show)")
    job = available[args.job]
    choices = {f.name: getattr(args, f.name) for f in dataclasses.fields(Scope) if hasattr(args, f.name)}
    if choices and not takes_choices(job):
        parser.error(f"{args.job} takes no options on what to evaluate")
    if takes_choices(job):
        choices.setdefault("end", dt.datetime.now(dt.timezone.utc))
    spark = build_session(f"claimbench-{args.job}")
    result = job(spark, args.source_dir, **choices)
    if args.show:
        result.show(50, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
