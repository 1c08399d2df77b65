"""Run one job over the tables in a folder.

    python -m orderledger --list
    python -m orderledger payment_report /data/tables --show 20
    python -m orderledger delivery_report /data/tables --out /data/reports/deliveries

Each job reads the tables under the folder and returns a DataFrame; ``--out``
writes it as Parquet to a folder that must not exist yet, ``--show`` prints
the first rows. Jobs that persist their own tables write them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from orderledger.plans import finance, ledger_checks, order_edits, order_sync, payment_report, shop_sync, stock_exports, stock_reports
from orderledger.streaming import feeds, late_orders, sync

MODULES = (payment_report, stock_reports, stock_exports, ledger_checks, finance, shop_sync, order_sync, order_edits, feeds, late_orders, sync)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the ledger and feed tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from orderledger.session import local_session

    spark = local_session()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
