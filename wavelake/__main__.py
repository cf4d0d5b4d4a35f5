"""Command line: list the queries and jobs, or run one and show its result.

    python -m wavelake list
    python -m wavelake run forprofit_by_state /data/waves [--rows 20] [--master local[8]]
    python -m wavelake run refresh_sa /data/waves --output /data/out/refresh_report

A query is any public function in ``wavelake.plans`` or ``wavelake.streaming``
whose first two parameters are ``spark`` and ``data_dir`` and whose other
parameters have defaults.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import wavelake.plans
import wavelake.streaming
from wavelake.session import build_session


def available() -> dict[str, Callable]:
    """Every query and job, by name."""
    found: dict[str, Callable] = {}
    for package in (wavelake.plans, wavelake.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                rest_optional = all(p.default is not p.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wavelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument("--output", help="write the whole result here as Parquet instead")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:42s} {doc}")
        return 0
    if args.name not in queries:
        print(f"unknown query {args.name!r}; see 'python -m wavelake list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = queries[args.name](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
