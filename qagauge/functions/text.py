"""Text expressions: missing-value tokens, questions, previews, prompts, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV loader reads as missing (the default missing-value tokens of
# pandas' CSV reader), compared exactly, without trimming or case folding.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The prompt sent to the answer model; the question goes between the two parts.
PROMPT_PREFIX = "Responde la siguiente pregunta de forma clara y concisa:\n\nPregunta: "
PROMPT_SUFFIX = "\n\nRespuesta:"

# White space removed around generated text: spaces, tabs, newlines, returns.
_OUTER_BLANKS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """Null when the value is null or exactly one of :data:`MISSING_TOKENS`."""
    c = col_(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_present(c) -> Column:
    """True when the value is neither null nor a missing-value token."""
    c = col_(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS)


def compose_question(title, content) -> Column:
    """Title, one space, content; nothing trimmed."""
    return F.concat(col_(title), F.lit(" "), col_(content))


def char_length(c) -> Column:
    """Length in characters (code points: an emoji counts one)."""
    return F.char_length(col_(c))


def preview(c, width: int, ellipsis: bool = True) -> Column:
    """The first ``width`` characters, plus ``...`` only when text was cut."""
    c = col_(c)
    cut = F.substring(c, 1, width)
    if not ellipsis:
        return cut
    return F.when(F.char_length(c) > width, F.concat(cut, F.lit("..."))).otherwise(c)


def strip_blanks(c) -> Column:
    """Remove leading and trailing spaces, tabs, newlines and carriage returns."""
    return F.regexp_replace(col_(c), _OUTER_BLANKS, "")


def normalize_answer(text, ok) -> Column:
    """Stripped text, or null when the call failed or nothing is left."""
    stripped = strip_blanks(text)
    return F.when(col_(ok) & (stripped != ""), stripped)


def build_prompt(question, prefix: str = PROMPT_PREFIX, suffix: str = PROMPT_SUFFIX) -> Column:
    """Insert the question, unchanged, into the prompt template."""
    return F.concat(F.lit(prefix), col_(question), F.lit(suffix))


def question_key(c) -> Column:
    """Cache key: lower-case hex MD5 of the UTF-8 bytes of the exact text."""
    return F.md5(F.encode(col_(c), "UTF-8"))
