"""Run one job from the command line.

    python -m stratiform JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is a function of ``stratiform.plans.jobs`` (``list`` prints them all);
FOLDER holds the deployment's tables as Parquet files. The result is written
as Parquet to ``--out``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stratiform.plans import jobs
from stratiform.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stratiform", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder of the deployment's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
