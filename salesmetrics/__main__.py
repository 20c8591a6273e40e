"""Run a batch job, or the streaming KPI job, from the command line.

    python -m salesmetrics JOB TABLES_DIR [--output PATH] [--format parquet|csv|json] [--show N]
    python -m salesmetrics stream RUN_DIR (--bootstrap SERVERS | --archive PATH)
                           [--topic T] [--every "2 seconds"]

With ``--output`` a batch result is written there (Spark's distributed writer);
otherwise up to ``--show`` rows are printed. ``stream`` runs the KPI stream on the
checkpoint and snapshot root in RUN_DIR: to the end of the available input, or, with
``--every``, continuously until stopped. Session settings come from the usual Spark
configuration (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from salesmetrics.plans import analysis, history, publishing, snapshot_reports, topic_health, topic_kpis

_MODULES = (topic_kpis, topic_health, snapshot_reports, publishing, analysis, history)
# Building blocks with the job signature that are not jobs themselves.
_NOT_JOBS = {"parsed_topic"}


def batch_jobs() -> dict:
    """Every batch job: public functions of the plan modules taking (spark, tables_dir)."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _NOT_JOBS
                    and getattr(fn, "__module__", "") == module.__name__):
                params = list(fn.__code__.co_varnames[: fn.__code__.co_argcount])
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def stream_main(argv: list[str]) -> int:
    """Run the streaming KPI job (see the module docstring)."""
    from pyspark.sql import SparkSession

    from salesmetrics import DEFAULT_TOPIC
    from salesmetrics.plans import streaming_jobs

    parser = argparse.ArgumentParser(prog="salesmetrics stream", description="Run the streaming KPI job.")
    parser.add_argument("run_dir", help="folder for the checkpoint and snapshots; reuse it to resume")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap", help="Kafka bootstrap servers")
    source.add_argument("--archive", help="folder of Parquet message files")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--every", help="processing-time trigger, e.g. '2 seconds'; runs until stopped")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("salesmetrics-stream").getOrCreate()
    run = streaming_jobs.StreamRun(args.run_dir)
    kafka = {"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else None
    if args.every:
        query = streaming_jobs.start_topic_kpi_stream(spark, run, topic=args.topic, kafka_options=kafka,
                                                      archive_path=args.archive, processing_time=args.every)
        query.awaitTermination()
    else:
        streaming_jobs.topic_kpi_snapshots(spark, run, topic=args.topic, kafka_options=kafka,
                                           archive_path=args.archive,
                                           files_per_trigger=1 if args.archive else None).show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job and print or write its result."""
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        return stream_main(argv[1:])
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="salesmetrics", description="Run a sales KPI batch job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=50, help="rows to print without --output")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"salesmetrics-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    if args.output:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
