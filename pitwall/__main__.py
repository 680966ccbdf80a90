"""Command-line jobs, for spark-submit or any scheduler.

    python -m pitwall refresh --store /shared/warehouse --archives '/landing/*.zip' --landing /shared/landing/run-1
    python -m pitwall ingest  --store ... --archives ... --landing ... [--tables drivers races]
    python -m pitwall build   --store ... [--unchecked]
    python -m pitwall attach  --store ...

Each prints one line per model or table and exits non-zero when a model
errored (refresh, build) so the scheduler can alert.
"""

from __future__ import annotations

import argparse
import sys

from pitwall.plans import warehouse
from pitwall.session import build_session
from pitwall.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pitwall")
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "ingest"):
        s = sub.add_parser(name)
        s.add_argument("--store", required=True)
        s.add_argument("--archives", required=True, nargs="+")
        s.add_argument("--landing", required=True)
        s.add_argument("--tables", nargs="*")
        if name == "refresh":
            s.add_argument("--unchecked", action="store_true")
    b = sub.add_parser("build")
    b.add_argument("--store", required=True)
    b.add_argument("--unchecked", action="store_true")
    a = sub.add_parser("attach")
    a.add_argument("--store", required=True)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("pitwall").getOrCreate()
    store = TableStore(spark, args.store)
    store.attach()
    if args.command == "attach":
        return 0
    if args.command == "ingest":
        counts = warehouse.ingest_snapshot(store, args.archives, args.landing, args.tables or None)
        for table, rows in counts.items():
            print(f"{table}\t{rows}")
        return 0
    if args.command == "refresh":
        runs = warehouse.refresh_warehouse(store, args.archives, args.landing, args.tables or None, run_checks=not args.unchecked)
    else:
        runs = warehouse.build_warehouse(store, run_checks=not args.unchecked)
    for r in runs:
        print(f"{r.model}\t{r.kind}\t{r.status}\t{'' if r.row_count is None else r.row_count}")
    return 1 if any(r.status == "error" for r in runs) else 0


if __name__ == "__main__":
    sys.exit(main())
