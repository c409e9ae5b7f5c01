"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files annexa.zip annexa/__main__.py quality_report /data/tables /data/out/quality_report
    python -m annexa build_indicators /data/tables /data/out/tidy --master local[8]

The job name is any ``(spark, tables_dir)`` job of :mod:`annexa.plans`; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from annexa.operators.sheets import LayoutRules
from annexa.plans import audit, dashboard, exports, files, series, sheets, streams
from annexa.session import build_session

JOB_MODULES = (audit, dashboard, sheets, files, exports, series, streams)


def find_job(name: str):
    """The ``(spark, tables_dir)`` job called ``name`` in the plan modules, or None."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]:
            return job
    return None


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, obj in vars(module).items():
            if not name.startswith("_") and find_job(name) is obj:
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="annexa", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    parser.add_argument("--work-dir", help="folder for the tables a build or refresh writes, overwritten by the next run")
    parser.add_argument("--strict", action="store_true", help="stop a build when a sheet fails its layout check")
    parser.add_argument("--year-labels", choices=["strict", "leading_digits"], help="how a build reads year labels")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("job, tables_dir and out_dir are required")
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"out": args.work_dir, "strict": args.strict,
               "rules": args.year_labels and LayoutRules(year_labels=args.year_labels)}
    options = {name: value for name, value in options.items() if value}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take the options for {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    job(spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
