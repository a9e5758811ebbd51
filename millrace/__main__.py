"""Run one job from the command line.

    python -m millrace JOB SOURCE_DIR [--master local[*]] [--show N]

JOB is a function name in ``millrace.jobs`` (``python -m millrace --list``
prints them).  The job reads the source tables from SOURCE_DIR, builds its
tables in a fresh lake and prints its result rows (or their count).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from millrace import jobs
from millrace.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m millrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name in millrace.jobs")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--master", help="Spark master, if neither spark-submit nor the configuration names one")
    parser.add_argument("--show", type=int, default=20, help="rows to print; 0 prints only the count")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
