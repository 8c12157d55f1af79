"""Run one job from the command line and write its result as Parquet.

    python -m qagauge quality.answer_quality_report /data/tables /data/out/report
    spark-submit --py-files qagauge.zip qagauge/__main__.py stores.upsert_validated /data/tables /data/out/store

The job is ``module.function`` of :mod:`qagauge.plans`.  Options after the
output path are ``name=value`` pairs passed to the job (integers and floats
are converted).  An existing output path is an error: results are never
written over.
"""

from __future__ import annotations

import argparse
import importlib

from qagauge.session import build_session, prepare


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="qagauge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function of qagauge.plans, e.g. quality.score_answers")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("options", nargs="*", help="name=value options of the job")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"qagauge.plans.{module_name}"), function_name)
    options = dict(item.split("=", 1) for item in args.options)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = prepare(SparkSession.builder.appName(f"qagauge {args.job}").getOrCreate())
    job(spark, args.data_dir, **{k: _value(v) for k, v in options.items()}) \
        .write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
