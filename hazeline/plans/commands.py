"""Job dispatch for the command line (see ``python -m hazeline --help``)."""

from __future__ import annotations

from datetime import datetime, timezone

from hazeline.operators import models
from hazeline.plans import jobs
from hazeline.sources import paged


def run_job(spark, args, transport_factory=None) -> None:
    out = getattr(args, "out", None)
    if args.job == "etl":
        labels = tuple(args.label) if args.label else None
        result = jobs.etl_job(spark, args.raw, out, dedup=args.dedup, labels=labels)
        print(result)
    elif args.job == "scan":
        path, corrupt = jobs.scan_job(spark, args.raw, out)
        print(f"{path}: {corrupt} corrupt lines or documents")
    elif args.job == "eda":
        print(jobs.eda_job(spark, f"{out}/pm25_clean", out, iso_based_year=args.iso_year))
    elif args.job == "features":
        print(jobs.features_job(spark, f"{out}/pm25_hourly", out))
    elif args.job == "train":
        result = jobs.train_job(spark, f"{out}/features", out)
        spark.read.parquet(result.metrics_path).show()
    elif args.job == "score":
        models.model_kind(args.model_type)
        print(jobs.score_job(spark, f"{out}/features", f"{out}/models", out, args.model_type))
    elif args.job == "forecast":
        print(jobs.forecast_job(spark, f"{out}/pm25_hourly", f"{out}/models", out, args.model_type))
    elif args.job == "backtest":
        spark.read.parquet(jobs.backtest_job(spark, f"{out}/features", out)).orderBy("month").show()
    elif args.job == "run":
        jobs.full_run(spark, args.raw, out, args.model_type).show()
    elif args.job == "refresh":
        print(f"merged {jobs.refresh_hourly_job(spark, args.raw, args.table)} clean readings")
    elif args.job == "backfill":
        if args.requests:
            requests = spark.read.parquet(args.requests)
        else:
            sensors = paged.sensor_table(spark, args.sensors)
            requests = paged.range_requests(sensors, args.interval, args.date_from, args.date_to, args.parameter)
        result = jobs.backfill_job(spark, requests, out, datetime.now(timezone.utc),
                                   transport=transport_factory(args))
        spark.read.parquet(result.summary_path).show()
    elif args.job == "poll":
        _poll(spark, args, transport_factory(args))


def _poll(spark, args, transport) -> None:
    from hazeline.streaming import poller

    state = poller.PollState(f"{args.state}/cursors", f"{args.state}/clocks", f"{args.state}/raw")
    settings = poller.PollSettings(
        parameter=args.parameter or None, interval=args.interval, delay_hours=args.delay_hours, window_hours=args.window_hours,
        fallback=not args.no_fallback, fallback_days=args.fallback_days, save_empty=args.save_empty, poll_seconds=args.poll_seconds)
    sensors = paged.sensor_table(spark, args.sensors)
    now = lambda batch_id: datetime.now(timezone.utc)

    def service(requests):
        return paged.fetch_with_transport(requests, transport)

    if args.once:
        batch_id = poller.next_batch(spark, state)
        poller.poll_batch(spark, service, state, sensors, batch_id, now(batch_id), settings).show()
    else:
        poller.start_polling(spark, service, state, sensors, now, f"{args.state}/checkpoint", settings).awaitTermination()
