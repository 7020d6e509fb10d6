"""Run one job: ``python -m followcast <job> <data_dir> [--param value ...]``.

With spark-submit, submit this file (``spark-submit followcast/__main__.py <job> <data_dir>``)
with the package installed on the cluster or shipped by ``--py-files``.

Examples::

    python -m followcast daily_follow_stats s3://bucket/ranking/inputs
    python -m followcast follow_rates_7d s3://bucket/ranking/inputs --end 2026-03-29
    python -m followcast --list

Job parameters (``--day``, ``--end``, ``--first``, ``--last``, ...) are passed by name. The job
writes its outputs under the session's shared folder; the command prints the row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from followcast.jobs import catalogue
from followcast.session import apply_recommended


def parse(argv: list[str]) -> tuple[argparse.Namespace, dict[str, str]]:
    parser = argparse.ArgumentParser(prog="followcast", description="Run one followcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args, rest = parser.parse_known_args(argv)
    params = {}
    it = iter(rest)
    for token in it:
        if not token.startswith("--"):
            parser.error(f"unexpected argument {token}")
        params[token[2:].replace("-", "_")] = next(it, None)
    return args, params


def main(argv: list[str] | None = None) -> int:
    args, params = parse(sys.argv[1:] if argv is None else argv)
    jobs = catalogue()
    if args.list or not args.job:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job}; use --list", file=sys.stderr)
        return 2
    if not args.data_dir:
        print("data_dir is required", file=sys.stderr)
        return 2
    spark = apply_recommended(SparkSession.builder.appName(f"followcast-{args.job}").getOrCreate())
    rows = jobs[args.job](spark, args.data_dir, **params).count()
    print(f"{args.job}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
