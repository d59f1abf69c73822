"""Run one report job and write its result.

    python -m shopledger <job> <tables_dir> <output_dir> [--format parquet|json]
    python -m shopledger --list
    spark-submit --py-files shopledger.zip shopledger/__main__.py <job> <tables_dir> <output_dir>

The output folder must not exist yet; it is complete once Spark's ``_SUCCESS``
marker is written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopledger import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopledger", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in table:
        parser.print_usage()
        return 2
    spark = SparkSession.builder.appName(f"shopledger-{args.job}").getOrCreate()
    df = table[args.job](spark, args.tables_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
