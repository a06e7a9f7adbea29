"""Run one job over a folder of tables.

    python -m custodia --list
    python -m custodia daily_arrivals /data/custody
    python -m custodia ingest_raw_entries /data/custody --output /data/out/store_view

Every job reads the tables of the given folder.  Its result is shown, or
written as Parquet with ``--output``.  Jobs that keep their own outputs
(ingest, reports, models) write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from custodia.plans import arrivals, cluster, custody, history, ingest, landing, profile, text
from custodia.streaming import alerts
from custodia.streaming import ingest as streaming

MODULES = (arrivals, profile, custody, history, ingest, landing, text, cluster, streaming, alerts)


def jobs() -> dict:
    """Every public job ``(spark, location)`` of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "location"] and returns.endswith("DataFrame"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="custodia", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("location", nargs="?", help="folder holding the tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"custodia-{args.job}").getOrCreate()
    result = available[args.job](spark, args.location)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
