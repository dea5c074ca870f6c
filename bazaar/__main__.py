"""Run one job from the command line and write its result.

    python -m bazaar <job> <tables-root> <output-path> [--format parquet|json] [--master local[8]]
    python -m bazaar --list
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from .plans import find_job, job_names

    p = argparse.ArgumentParser(prog="bazaar", description="Run one of the shop's Spark jobs.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?", help="folder holding one Parquet table per name")
    p.add_argument("output", nargs="?", help="new folder for the job's result")
    p.add_argument("--format", default="parquet", choices=["parquet", "json"])
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    p.add_argument("--list", action="store_true", help="list the job names and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if not (args.root and args.output):
        p.error("job, root and output are required")
    from .session import build_session
    from .sources import write_table

    spark = build_session(args.master, args.shuffle_partitions, app_name=f"bazaar-{args.job}")
    result = find_job(args.job)(spark, args.root)
    write_table(result, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
