"""Run one job over a folder of tables and write its result.

    python -m civicpulse party_reputation /data/tables /data/out/report \\
        --checkpoint-dir /shared/checkpoints --format parquet

``--list`` prints the available jobs.  The Spark master and other settings
come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from civicpulse.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``civicpulse.plans.jobs`` taking (spark, folder) and returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate results, if the session names none")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")

    from civicpulse.session import build_session

    spark = build_session(app_name=f"civicpulse-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = found[args.job](spark, args.tables)
    result.write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
