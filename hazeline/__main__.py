"""Command line: run one job, or the whole chain, on the current Spark session.

    python -m hazeline etl --raw RAW_FOLDER --out OUT_FOLDER [--dedup] [--label 1hour]
    python -m hazeline scan --raw RAW_FOLDER --out OUT_FOLDER
    python -m hazeline eda --out OUT_FOLDER [--iso-year]
    python -m hazeline features --out OUT_FOLDER
    python -m hazeline train --out OUT_FOLDER
    python -m hazeline score --out OUT_FOLDER [--model-type rf]
    python -m hazeline forecast --out OUT_FOLDER [--model-type lr]
    python -m hazeline backtest --out OUT_FOLDER
    python -m hazeline run --raw RAW_FOLDER --out OUT_FOLDER [--model-type lr]
    python -m hazeline refresh --raw NEW_FILES_FOLDER --table HOURLY_TABLE
    python -m hazeline backfill --requests TABLE --out OUT_FOLDER --base-url URL [--api-key-env NAME]
    python -m hazeline backfill --sensors 1,2 [--interval hourly] [--date-from 2024-01-01] [--date-to 2025-01-01]
                                [--parameter pm25] --out OUT_FOLDER --base-url URL [--api-key-env NAME]
    python -m hazeline poll --sensors 1,2 --state FOLDER --base-url URL [--api-key-env NAME] [--once]
                            [--interval hourly] [--parameter pm25] [--delay-hours 24] [--window-hours 24]
                            [--no-fallback] [--fallback-days 30] [--save-empty] [--poll-seconds 600]

Every job reads what the previous one wrote below OUT_FOLDER.  Submit it with
``spark-submit -m`` or run it where a session can be created; session
settings (master, memory, ``spark.checkpoint.dir``) come from the submitter.
"""

from __future__ import annotations

import argparse
import os
import sys
from pyspark.sql import SparkSession


def _transport(args):
    from hazeline.sources.http import HttpTransport
    key = os.environ.get(args.api_key_env) if args.api_key_env else None
    return HttpTransport(args.base_url, api_key=key)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("etl", "scan", "eda", "features", "train", "score", "forecast", "backtest", "run", "refresh", "backfill", "poll"):
        p = sub.add_parser(name)
        if name in ("etl", "scan", "run", "refresh"):
            p.add_argument("--raw", required=True)
        if name == "refresh":
            p.add_argument("--table", required=True)
        if name not in ("poll", "refresh"):
            p.add_argument("--out", required=True)
        if name == "etl":
            p.add_argument("--dedup", action="store_true")
            p.add_argument("--label", action="append")
        if name == "eda":
            p.add_argument("--iso-year", action="store_true")
        if name in ("score", "forecast", "run"):
            p.add_argument("--model-type", default="lr")
        if name in ("backfill", "poll"):
            p.add_argument("--base-url", required=True)
            p.add_argument("--api-key-env")
        if name == "backfill":
            which = p.add_mutually_exclusive_group(required=True)
            which.add_argument("--requests", help="Parquet table of fetch requests")
            which.add_argument("--sensors", help="comma-separated sensor ids")
            p.add_argument("--interval", default="hourly")
            p.add_argument("--date-from", default="", help="first day or UTC time; open if left out")
            p.add_argument("--date-to", default="")
            p.add_argument("--parameter")
        if name == "poll":
            p.add_argument("--sensors", required=True, help="comma-separated sensor ids")
            p.add_argument("--state", required=True)
            p.add_argument("--once", action="store_true")
            p.add_argument("--interval", default="hourly")
            p.add_argument("--parameter", default="pm25", help="empty for all parameters")
            p.add_argument("--delay-hours", type=int, default=24, help="how late readings are published")
            p.add_argument("--window-hours", type=int, default=24, help="first window of a new sensor")
            p.add_argument("--no-fallback", action="store_true", help="do not ask for daily values when an hourly window is empty")
            p.add_argument("--fallback-days", type=int, default=30)
            p.add_argument("--save-empty", action="store_true")
            p.add_argument("--poll-seconds", type=int, default=600)
    args = parser.parse_args(argv)

    from hazeline.plans.commands import run_job
    spark = SparkSession.builder.appName(f"hazeline-{args.job}").getOrCreate()
    run_job(spark, args, _transport if args.job in ("backfill", "poll") else None)
    return 0


if __name__ == "__main__":
    sys.exit(main())
