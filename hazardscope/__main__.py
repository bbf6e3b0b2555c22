"""Run the batch jobs over one folder of landed tables.

    python -m hazardscope --input /landed --output /reports [--jobs impacts rankings ...]

Each job writes its tables and reports under ``<output>/<job>``.  On a cluster
submit this module with spark-submit; the session's own settings are used,
and only the time zone is set to UTC.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from hazardscope.plans import appeal_jobs, event_jobs, impact_jobs, landing_jobs, linked_jobs, ranking_jobs
from hazardscope.session import ensure_utc

JOBS = {
    "dimensions": ranking_jobs.run_dimension_tables,
    "impacts": impact_jobs.run_impact_return_periods,
    "rankings": ranking_jobs.run_rankings,
    "linked_tables": linked_jobs.run_linked_tables,
    "flattened": impact_jobs.run_flatten_impact_properties,
    "quarantine": impact_jobs.run_impact_quarantine,
    "episodes": event_jobs.run_regional_episodes,
    "appeals": appeal_jobs.run_regional_appeals,
    "landed_impacts": landing_jobs.run_land_impact_items,
    "landed_events": landing_jobs.run_land_event_items,
    "landed_appeals": appeal_jobs.run_land_appeal_pages,
}


def run(spark: SparkSession, input_folder: str, output_folder: str, jobs: list[str] | None = None) -> dict:
    """Run the named jobs (all by default); returns what each one wrote."""
    ensure_utc(spark)
    written = {}
    for name in jobs or list(JOBS):
        written[name] = JOBS[name](spark, input_folder, f"{output_folder.rstrip('/')}/{name}")
    return written


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hazardscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="folder holding the landed <table>.parquet files")
    parser.add_argument("--output", required=True, help="folder the reports are written under")
    parser.add_argument("--jobs", nargs="*", choices=sorted(JOBS), help="jobs to run (default: all)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hazardscope").getOrCreate()
    print(json.dumps(run(spark, args.input, args.output, args.jobs), default=str))


if __name__ == "__main__":
    main(sys.argv[1:])
