"""Run one analysis job from the command line and store its result.

    python -m newswire list
    python -m newswire conflict_heatmap /data/feed --out /data/results [--format parquet]

The result replaces ``<out>/<job>`` in the chosen Spark format.  Session
settings come from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import sys

from newswire.plans import jobs
from newswire.session import build_session
from newswire.sources.sinks import write_result


def available() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newswire", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="folder for the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.tables or not args.out:
        parser.error(f"need a job from 'list', a tables folder and --out (got {args.job!r})")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"newswire-{args.job}", conf=conf)
    result = getattr(jobs, f"run_{args.job}")(spark, args.tables)
    write_result(result, args.out, args.job, args.format)
    print(f"{args.job}: stored under {args.out.rstrip('/')}/{args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
