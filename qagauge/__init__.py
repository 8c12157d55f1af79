"""qagauge: answer-quality evaluation jobs for Apache Spark.

The package prepares question-answer corpora, routes and decodes the messages of
the evaluation service's topics, generates and scores answers, gates them by
quality with bounded retries, upserts validated results into keyed stores and
reports on quality, caching and throughput.  Every job is a DataFrame plan, so
the same code runs on a laptop and on a cluster.

Layout:

* ``qagauge.functions`` -- column expressions (text, JSON fields, scores, times).
* ``qagauge.sources``   -- table, topic and CSV readers and writers.
* ``qagauge.operators`` -- DataFrame -> DataFrame transformations.
* ``qagauge.plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``qagauge.streaming`` -- Structured Streaming versions of the stage jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value into Python UDFs, so workers
    need not have it installed (a cluster image usually does not)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
