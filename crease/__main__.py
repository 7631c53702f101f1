"""Run one job from the command line.

    python -m crease season_batting /data/cricket --show 20
    python -m crease venue_scores /data/cricket --out /tables/venue_scores
    python -m crease --list

Batch jobs print their first rows or, with ``--out``, write their result
as Parquet to a new folder. Streaming jobs process the feed until caught up.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from crease.jobs import batch, records, streams
from crease.session import build_session
from crease.sources.sinks import write_table


def job_table() -> dict[str, Callable]:
    """Every job by name."""
    jobs = {}
    for module in (batch, records, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crease", description="Run a cricket analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--run", help="folder of a streaming job's or merge's table and progress; name it again to resume")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = job_table()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job name and a source folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    options = {"run": args.run} if args.run else {}
    if options and "run" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} keeps no progress, so --run does not apply")

    spark = build_session(f"crease-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.source_dir, **options)
    if args.out:
        write_table(result, args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
