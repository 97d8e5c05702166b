"""Run one report or job: ``python -m shoplens NAME TABLES_DIR [--out PATH] [--show N] [--master URL]``.

Without ``--out`` the result is printed (``--show`` rows); with it the result is written as Parquet,
replacing earlier output. Shuffle partitions and scan splits are sized for the table folder and the
cluster's cores unless ``--keep-conf`` is given. ``python -m shoplens --list`` lists the names.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.catalog import runnable
from shoplens.session import build_session, fit_to_input


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--keep-conf", action="store_true")
    args = parser.parse_args(argv)
    names = runnable()
    if args.list or not args.name:
        print("\n".join(sorted(names)))
        return 0
    if args.name not in names or not args.tables_dir:
        parser.error(f"unknown report {args.name!r} or missing tables folder; use --list")
    spark = build_session(f"shoplens-{args.name}", master=args.master)
    if not args.keep_conf:
        fit_to_input(spark, args.tables_dir)
    result = names[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
