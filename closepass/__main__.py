"""Run one job from the command line and write its result.

    python -m closepass weekly_load --tables hdfs:///warehouse/neo \
        --param run_date=2024-09-23 --out hdfs:///reports/weekly_2024-09-23

``--param`` may repeat; values are passed as text (dates, policies) or as
integers when they look like integers.  ``--out`` must not exist yet; without
it the first rows are shown instead.  The session comes from the submitting environment, so
cluster settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from closepass.plans import (
    batch,
    catch_up,
    domain_reports,
    feed_jobs,
    file_jobs,
    history,
    record_jobs,
    repair,
    staged_jobs,
    table_reports,
    wide,
)
from closepass.streaming import alerts
from closepass.streaming import jobs as streaming_jobs

MODULES = [
    batch, catch_up, domain_reports, feed_jobs, file_jobs, history, record_jobs, repair, staged_jobs,
    table_reports, wide, alerts, streaming_jobs,
]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def parse_params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="closepass", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. weekly_load or batch_quality")
    parser.add_argument("--tables", required=True, help="folder holding the <name>.parquet tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"closepass-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables, **parse_params(args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
