"""Runs a named query on a folder of extracts. Without arguments, lists the queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import (
    curation,
    drift,
    estimates,
    identity,
    loading,
    models,
    monitoring,
    quality,
    streams,
    teaching,
)
from rollbook.runtime import build_session

_QUERY_MODULES = (
    loading,
    identity,
    curation,
    quality,
    drift,
    monitoring,
    teaching,
    streams,
    estimates,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the query modules whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="rollbook.plans", description=__doc__)
    parser.add_argument("query", nargs="?", choices=queries, metavar="query")
    parser.add_argument(
        "data_dir", nargs="?", default=".", help="the folder of Parquet extracts"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; otherwise a preview is shown",
    )
    args = parser.parse_args(argv)
    if args.query is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = queries[args.query](build_session(f"rollbook {args.query}"), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
