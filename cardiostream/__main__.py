"""Run a named query over a folder of Parquet tables and print or save its result.

    python -m cardiostream list
    python -m cardiostream run QUERY TABLES_DIR [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import os
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardiostream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from .plans.catalog import QUERIES

    if args.command == "list":
        try:
            for name, fn in sorted(QUERIES.items()):
                doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
                print(f"{name:40s} {doc}")
        except BrokenPipeError:
            # The reader stopped early (e.g. `| head`): exit quietly.
            os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
        return 0

    from .session import build_session

    spark = build_session(args.master)
    df = QUERIES[args.query](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
