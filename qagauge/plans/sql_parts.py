"""DuckDB SQL fragments shared by the result statements of the jobs.

A result statement says what a job returns in plain SQL over the same
tables, registered as views under the table names.  Tests run them in DuckDB
and compare with the Spark job.
"""

from ..functions.text import MISSING_TOKENS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}"


# Raw corpus with missing-value tokens nulled.
CLEAN_CORPUS = f"""clean AS (
  SELECT line_no, class_id, {nulled('title')}, {nulled('content')}, {nulled('best_answer')}
  FROM corpus_raw)"""

# Eligible rows: complete, classes 1..10, question of 20..2000 characters.
ELIGIBLE = CLEAN_CORPUS + """,
eligible AS (
  SELECT line_no, class_id, title || ' ' || content AS question, best_answer AS reference_answer
  FROM clean
  WHERE class_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL
    AND best_answer IS NOT NULL AND class_id BETWEEN 1 AND 10
    AND length(title || ' ' || content) BETWEEN 20 AND 2000)"""

# Topic messages: j is the payload as JSON when it is a JSON object.
MESSAGES = """msgs AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                 THEN CAST(payload AS JSON) END AS j
  FROM topic_log)"""


def jtype(key: str) -> str:
    return f"json_type(j, '$.{key}')"


def jstr(key: str) -> str:
    return f"(CASE WHEN {jtype(key)} = 'VARCHAR' THEN j->>'$.{key}' END)"


def jnum(key: str) -> str:
    return f"(CASE WHEN {jtype(key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j->>'$.{key}' AS DOUBLE) END)"


def jint(key: str) -> str:
    return f"(CASE WHEN {jtype(key)} IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.{key}' AS INTEGER) END)"


def reference() -> str:
    """respuesta_original when present and not null, else respuesta_yahoo."""
    return (f"(CASE WHEN {jtype('respuesta_original')} IS NOT NULL AND {jtype('respuesta_original')} <> 'NULL' "
            f"THEN {jstr('respuesta_original')} ELSE {jstr('respuesta_yahoo')} END)")


def cosine(a: str, b: str) -> str:
    """Raw cosine of two float vectors in double: null for null vectors or a
    zero norm, NaN when an element is NaN."""
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    na, nb = f"list_sum(list_transform({da}, lambda x: x * x))", f"list_sum(list_transform({db}, lambda x: x * x))"
    dot = f"list_sum(list_transform(list_zip({da}, {db}), lambda p: p[1] * p[2]))"
    return (f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"WHEN isnan({na}) OR isnan({nb}) THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {na} = 0 OR {nb} = 0 THEN NULL "
            f"ELSE {dot} / (sqrt({na}) * sqrt({nb})) END)")


def finish(raw: str, clamp: bool = True, digits: bool = True) -> str:
    s = f"(CASE WHEN {raw} IS NULL OR isnan({raw}) THEN 0.0 ELSE {raw} END)"
    if clamp:
        s = f"greatest(0.0, least(1.0, {s}))"
    if digits:
        s = f"(floor({s} * 10000 + 0.5) / 10000)"
    return s


BAND = """CASE WHEN {s} >= 0.7 THEN '0.7-1.0 (Excelente)' WHEN {s} >= 0.6 THEN '0.6-0.7 (Bueno)'
  WHEN {s} >= 0.5 THEN '0.5-0.6 (Regular)' ELSE '<0.5 (Malo)' END"""

LEVEL = "CASE WHEN {s} >= 0.75 THEN 'alta' WHEN {s} >= 0.5 THEN 'media' ELSE 'baja' END"

# Distinct recorded calls with their outcome.
CALLS = """calls AS (
  SELECT DISTINCT question_md5, attempt, status_code, response_text FROM model_responses),
outcomes AS (
  SELECT *, CASE WHEN status_code = 200 AND response_text IS NOT NULL AND response_text <> '' THEN 'success'
                 WHEN status_code = 200 THEN 'empty' WHEN status_code = 429 THEN 'quota'
                 WHEN status_code IN (500, 503) THEN 'overload' ELSE 'unknown' END AS outcome
  FROM calls)"""

# Stripped text: outer spaces, tabs, newlines and carriage returns removed.
def strip(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')"
