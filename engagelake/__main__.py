"""Run one job from the command line.

    python -m engagelake <job> --tables <folder of raw tables> [--out <folder>] [--show N]

The result is written as Parquet to ``--out`` when given, else shown. Jobs are
the functions of ``engagelake.plans`` that take (spark, tables_dir).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from engagelake.plans import ingest_jobs, insight_jobs, landing_jobs, refresh, report_export, report_jobs, star_jobs, upserts

MODULES = (report_jobs, report_export, star_jobs, landing_jobs, ingest_jobs, upserts, insight_jobs, refresh)


def jobs() -> dict:
    """Public (spark, tables) functions of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]:
                found[name] = fn
    found["silver_replay_by_load_date"] = upserts.silver_replay_job
    return found


def main() -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="engagelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"engagelake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
