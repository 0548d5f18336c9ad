"""Run a named query or job from the command line.

    python -m telemetra <query> <folder of tables> [--out PATH] [--show N] [--master URL]

Without --out the first N rows are printed; with --out the result is written as Parquet.
`python -m telemetra --list` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from telemetra.plans import queries
from telemetra.session import build_session


#: The functions that the queries module itself defines.
NAMES = sorted(n for n, f in vars(queries).items() if not n.startswith("_") and getattr(f, "__module__", "") == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telemetra", description="Run a named telemetry query or job.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(NAMES))
        return 0
    if args.query not in NAMES or not args.tables:
        parser.error("give a known query name and the folder of tables")
    spark = build_session(f"telemetra-{args.query}", master=args.master)
    df = getattr(queries, args.query)(spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
