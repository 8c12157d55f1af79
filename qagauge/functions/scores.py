"""Similarity scores, their finishing rules, bands and levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.6

# Report bands of stored scores (lower bound, label), best first.
SCORE_BANDS = (
    (0.7, "0.7-1.0 (Excelente)"),
    (0.6, "0.6-0.7 (Bueno)"),
    (0.5, "0.5-0.6 (Regular)"),
    (None, "<0.5 (Malo)"),
)

# Similarity levels of the result log (lower bound, label), best first.
SIMILARITY_LEVELS = (
    (0.75, "alta"),
    (0.5, "media"),
    (None, "baja"),
)

# Prefix of the reason attached to answers sent back for a low score.
LOW_SCORE_REASON = "score_bajo"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cosine(a, b) -> Column:
    """Cosine of two float vectors in double precision.

    Null when either vector is null or a norm is zero; NaN when an element is
    NaN.  Vectors are assumed to have equal length.
    """
    a, b = _c(a), _c(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    norm_a = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    norm_b = F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.try_divide(dot, F.sqrt(norm_a) * F.sqrt(norm_b))


def failures_to_zero(s) -> Column:
    """Null and NaN become 0.0, so that no failure can pass a threshold."""
    s = _c(s)
    return F.coalesce(F.nanvl(s, F.lit(0.0)), F.lit(0.0))


def clamp01(s) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), _c(s)))


def round_half_up(s, digits: int = 4) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: the rounding every scorer applies."""
    scale = float(10 ** digits)
    return F.floor(_c(s) * scale + 0.5) / scale


def finish_score(raw, clamp: bool = True, digits: int | None = 4) -> Column:
    """Final score from a raw cosine: failures first become 0, then the
    path's rule clamps to [0, 1], rounds, or both."""
    s = failures_to_zero(raw)
    if clamp:
        s = clamp01(s)
    if digits is not None:
        s = round_half_up(s, digits)
    return s


def score_band(s) -> Column:
    s = _c(s)
    expr = None
    for bound, label in SCORE_BANDS:
        if bound is None:
            return expr.otherwise(label)
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return expr


def band_rank(s) -> Column:
    """1 for the best band down to 4 for the lowest."""
    s = _c(s)
    expr = None
    for rank, (bound, _) in enumerate(SCORE_BANDS, start=1):
        if bound is None:
            return expr.otherwise(rank)
        expr = F.when(s >= bound, rank) if expr is None else expr.when(s >= bound, rank)
    return expr


def similarity_level(s) -> Column:
    s = _c(s)
    expr = None
    for bound, label in SIMILARITY_LEVELS:
        if bound is None:
            return expr.otherwise(label)
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return expr


def retry_reason(score) -> Column:
    """``score_bajo_`` and the score rounded to exactly four decimals."""
    return F.concat(F.lit(LOW_SCORE_REASON + "_"),
                    F.format_string("%.4f", round_half_up(_c(score), 4)))


def round_decimal(s, digits: int = 4) -> Column:
    """Half-away-from-zero rounding done in decimal, returned as double."""
    return F.round(_c(s).cast("decimal(38,18)"), digits).cast("double")


def lexical_cosine(a, b) -> Column:
    """Term-frequency cosine of two texts, computed without leaving the JVM.

    Tokens are maximal runs of Unicode letters and digits of the lower-cased
    text.  Both token lists are tagged by side, sorted together, and one pass
    over the sorted list accumulates the per-term count products and squares.
    0.0 when either text is null or has no token.
    """
    pattern = r"[\p{L}\p{N}]+"
    ta = F.regexp_extract_all(F.lower(_c(a)), F.lit(pattern), 0)
    tb = F.regexp_extract_all(F.lower(_c(b)), F.lit(pattern), 0)
    tagged = F.array_sort(F.concat(
        F.transform(ta, lambda t: F.struct(t.alias("t"), F.lit(0).alias("s"))),
        F.transform(tb, lambda t: F.struct(t.alias("t"), F.lit(1).alias("s")))))
    zero = F.lit(0).cast("long")
    start = F.struct(F.lit(None).cast("string").alias("p"), zero.alias("ca"), zero.alias("cb"),
                     zero.alias("dot"), zero.alias("na"), zero.alias("nb"))

    def step(acc, x):
        in_a = F.when(x["s"] == 0, 1).otherwise(0).cast("long")
        in_b = F.when(x["s"] == 1, 1).otherwise(0).cast("long")
        same = F.coalesce(acc["p"] == x["t"], F.lit(False))
        return F.when(same, F.struct(
            acc["p"].alias("p"), (acc["ca"] + in_a).alias("ca"), (acc["cb"] + in_b).alias("cb"),
            acc["dot"].alias("dot"), acc["na"].alias("na"), acc["nb"].alias("nb"),
        )).otherwise(F.struct(
            x["t"].alias("p"), in_a.alias("ca"), in_b.alias("cb"),
            (acc["dot"] + acc["ca"] * acc["cb"]).alias("dot"),
            (acc["na"] + acc["ca"] * acc["ca"]).alias("na"),
            (acc["nb"] + acc["cb"] * acc["cb"]).alias("nb"),
        ))

    def finish(acc):
        dot = (acc["dot"] + acc["ca"] * acc["cb"]).cast("double")
        na = (acc["na"] + acc["ca"] * acc["ca"]).cast("double")
        nb = (acc["nb"] + acc["cb"] * acc["cb"]).cast("double")
        return F.coalesce(F.try_divide(dot, F.sqrt(na * nb)), F.lit(0.0))

    return F.when(_c(a).isNull() | _c(b).isNull(), F.lit(0.0)).otherwise(
        F.aggregate(tagged, start, step, finish))
