"""Command line: run one job on a data folder.

    python -m lodgeframe list
    python -m lodgeframe run occupancy --data /data/hotel --param stat_date=2024-12-20 --show 20
    python -m lodgeframe run admit_bookings --data /data/hotel --out /data/runs --param as_of=2024-12-20

``--out`` also receives the job's result as Parquet under ``<out>/<job>-result``.
"""

from __future__ import annotations

import argparse
import sys

from lodgeframe.plans import catalogue
from lodgeframe.session import build_session


def _value(text: str):
    """Parameter text as None, an int, a tuple (comma-separated) or the text itself."""
    if text.lower() in ("none", "null"):
        return None
    if "," in text:
        return tuple(_value(part) for part in text.split(","))
    if text.lstrip("-").isdigit() and not (len(text) > 1 and text.startswith("0")):
        return int(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgeframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the feeds as <feed>.parquet")
    run.add_argument("--out", help="folder for written snapshots and the result")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m lodgeframe list'", file=sys.stderr)
        return 2
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    conf = {"spark.lodgeframe.output.dir": args.out} if args.out else None
    spark = build_session(f"lodgeframe-{args.job}", master=args.master, conf=conf)
    result = jobs[args.job](spark, args.data, **params)
    if args.show:
        result.show(args.show, truncate=False)
    if args.out:
        result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{args.job}-result")
    if not args.show and not args.out:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
