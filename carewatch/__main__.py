"""Command line: build the marts, load deliveries, or run one query.

    python -m carewatch build <raw-folder>
    python -m carewatch load <landing-folder> <warehouse-folder>
    python -m carewatch query <name> <raw-folder> [--rows N]
    python -m carewatch list

Spark settings come from the usual ``spark-submit`` / ``--conf`` mechanisms;
the session also gets :func:`carewatch.session.recommended_conf`.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = (
    "carewatch.plans.models",
    "carewatch.plans.reports",
    "carewatch.plans.profiling",
    "carewatch.plans.quality",
    "carewatch.plans.analyses",
    "carewatch.plans.ingest",
    "carewatch.plans.sync",
    "carewatch.plans.arrivals",
    "carewatch.plans.refresh",
)


def jobs() -> dict:
    """Every job of the form ``job(spark, folder)``, by name."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == name and not fn_name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    found[fn_name] = fn
    return found


def _session(app: str):
    from pyspark.sql import SparkSession

    from carewatch.session import recommended_conf

    builder = SparkSession.builder.appName(app)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carewatch", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="write the five marts and run the fifty checks")
    b.add_argument("raw")
    ld = sub.add_parser("load", help="load new delivery files into a raw warehouse")
    ld.add_argument("landing")
    ld.add_argument("warehouse")
    q = sub.add_parser("query", help="run one query and show its first rows")
    q.add_argument("name")
    q.add_argument("raw")
    q.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = _session(f"carewatch-{args.command}")
    if args.command == "build":
        from carewatch.plans.refresh import build

        result = build(spark, args.raw)
        print(f"marts written below {result.run_dir}")
        failed = result.checks.where("NOT passed")
        failed.show(60, truncate=False)
        return 1 if failed.limit(1).count() else 0
    if args.command == "load":
        from carewatch.plans.ingest import RawWarehouse, load_files
        from carewatch.sources.delivery import read_landing

        load_files(RawWarehouse(spark, args.warehouse), read_landing(spark, args.landing)).show(truncate=False)
        return 0
    job = jobs().get(args.name)
    if job is None:
        print(f"unknown query {args.name!r}; see 'python -m carewatch list'", file=sys.stderr)
        return 2
    job(spark, args.raw).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
