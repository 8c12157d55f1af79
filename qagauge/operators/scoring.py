"""Scoring generated answers against human answers.

Vector scores take each text's stored embedding (keyed by the hex MD5 of its
exact UTF-8 text) and compute the cosine in the JVM.  The two lookups are
left joins on a unique key; a hot reference answer is split across tasks by
adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scores import cosine, finish_score, lexical_cosine
from .models import worker_cached

EMPTY_TEXT, NO_VECTOR = "empty_text", "no_vector"


def _text_given(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def attach_vector(df: DataFrame, vectors: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Left-join the stored vector of ``text_col``; null for null or empty text."""
    key = f"_{out_col}_md5"
    lookup = vectors.select(F.col("text_md5").alias(key), F.col("vector").alias(out_col))
    keyed = df.withColumn(key, F.when(_text_given(text_col), F.md5(F.col(text_col))))
    return keyed.join(lookup, key, "left").drop(key)


def raw_vector_scores(df: DataFrame, vectors: DataFrame, reference: str = "reference_answer",
                      answer: str = "generated_answer") -> DataFrame:
    """Add ``raw``: the cosine of the two texts' vectors before any finishing.

    Null when a text is null or empty, a vector is missing or null, or a norm
    is zero; NaN when a vector holds NaN.  Also adds ``score_error``:
    ``empty_text``, ``no_vector`` or null.
    """
    with_ref = attach_vector(df, vectors, reference, "_ref_vec")
    both = attach_vector(with_ref, vectors, answer, "_ans_vec")
    texts_ok = _text_given(reference) & _text_given(answer)
    raw = F.when(texts_ok, cosine("_ref_vec", "_ans_vec"))
    return (both.withColumn("raw", raw)
            .withColumn("score_error",
                        F.when(~texts_ok, EMPTY_TEXT)
                        .when(F.col("raw").isNull() | F.isnan("raw"), NO_VECTOR))
            .drop("_ref_vec", "_ans_vec"))


def vector_scores(df: DataFrame, vectors: DataFrame, reference: str = "reference_answer",
                  answer: str = "generated_answer", clamp: bool = True,
                  digits: int | None = 4) -> DataFrame:
    """Add ``raw``, ``score_error`` and the finished ``score``."""
    return raw_vector_scores(df, vectors, reference, answer).withColumn(
        "score", finish_score("raw", clamp, digits))


def guard_scores(df: DataFrame, reference: str = "reference_answer",
                 answer: str = "generated_answer") -> DataFrame:
    """Messages with a null or empty text on either side: score 0.0 and a tag.

    Runs before any model call, so such messages never reach the encoder.
    Blanks are text, not empty.
    """
    ref_missing = ~_text_given(reference)
    ans_missing = ~_text_given(answer)
    return (df.filter(ref_missing | ans_missing)
            .withColumn("score", F.lit(0.0))
            .withColumn("error", F.when(ref_missing, "empty_reference").otherwise("empty_answer")))


def lexical_scores(df: DataFrame, reference: str = "reference_answer",
                   answer: str = "generated_answer", digits: int | None = 4) -> DataFrame:
    """Offline scorer: term-frequency cosine of the two texts, no model needed."""
    return df.withColumn("score", finish_score(lexical_cosine(reference, answer),
                                               clamp=False, digits=digits))


# An encoder maps a list of texts to an array of shape (len(texts), dim).
Encoder = Callable[[list[str]], np.ndarray]

def embed_texts(df: DataFrame, text_col: str, encoder_factory: Callable[[], Encoder],
                out_col: str = "vector") -> DataFrame:
    """Encode a text column into ``array<float>`` vectors.

    The encoder is built once per Python worker and reused for every Arrow
    batch (an iterator pandas UDF).  Null texts give null vectors.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_cached(encoder_factory)
        for texts in batches:
            present = np.flatnonzero(texts.notna().to_numpy())
            values = [None] * len(texts)
            if len(present):
                vecs = np.asarray(encoder(texts.iloc[present].tolist()), dtype=np.float32)
                for row, vec in zip(present, vecs):
                    values[row] = vec
            yield pd.Series(values, index=texts.index, dtype=object)

    return df.withColumn(out_col, encode(F.col(text_col)))
