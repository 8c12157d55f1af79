"""Structured Streaming jobs of the evaluation stages.

Each job reads the topic log as a stream, applies the same batch operators
to every micro-batch inside ``foreachBatch`` and commits the batch's outputs
exactly once (see :mod:`qagauge.streaming.commits`), so a job stopped and
restarted from its checkpoint neither loses nor repeats work.
"""
