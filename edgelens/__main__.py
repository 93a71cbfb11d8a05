"""Submit one job: ``spark-submit edgelens/__main__.py JOB FOLDER [--day D] [--store S] ...``.

JOB is a function of ``edgelens.plans``; further options are passed to it by
name.  A job with a store leaves its result there; the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from edgelens.plans import backfill, batch, live, traffic
from edgelens.session import JOB_CONF


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="edgelens", description=__doc__)
    parser.add_argument("job", help="for example backfill_domain_requests")
    parser.add_argument("folder", help="folder that holds the tables")
    for option, meaning in {
        "day": "archived day to rebuild, yyyyMMdd",
        "store": "report store of a backfill",
        "archive": "text archive to rebuild from",
        "root": "folder for a stream's checkpoint and results",
        "target": "folder for documents",
    }.items():
        parser.add_argument(f"--{option}", help=meaning)
    options = {k: v for k, v in vars(parser.parse_args(arguments)).items() if v is not None}
    name, folder = options.pop("job"), options.pop("folder")
    job = next((getattr(plans, name) for plans in (backfill, batch, live, traffic) if hasattr(plans, name)), None)
    if job is None:
        parser.error(f"there is no job named {name}")
    spark = SparkSession.builder.config(map=JOB_CONF).appName(f"edgelens {name}").getOrCreate()
    job(spark, folder, **options).show(20, truncate=False)


if __name__ == "__main__":
    main()
