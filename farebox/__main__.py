"""Run one named query from the command line and print its result.

    python -m farebox QUERY INPUT_FOLDER [--rows N]
    python -m farebox --list

``INPUT_FOLDER`` holds the input tables as Parquet (``trips.parquet``,
``trip_resend.parquet``, ``trip_lines.parquet``, ``code_lists.parquet``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from farebox import queries


def available() -> list[str]:
    names = []
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m farebox", description="Run a trip-study query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in available():
            print(f"{name:34s} {(getattr(queries, name).__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in available() or not args.source_dir:
        parser.error("give a query from --list and the folder of input tables")
    spark = SparkSession.builder.appName(f"farebox-{args.query}").getOrCreate()
    getattr(queries, args.query)(spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
