"""Typed access to JSON message fields.

A payload is parsed once into a Variant.  The *kind* of a field is the first
three letters of its Variant type name, or ``ABS`` when the field is absent:
``STR`` string, ``VOI`` JSON null, ``BIG``/``INT``/``SMA``/``TIN`` integers,
``DEC``/``DOU``/``FLO`` other numbers, ``BOO`` booleans, ``OBJ`` objects and
``ARR`` arrays.  The producers of the service mix these freely, and jobs
must tell an absent field from an explicit null and a number from a string.
A kind is one short string per field, which keeps generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT, NULL, STRING, OBJECT = "ABS", "VOI", "STR", "OBJ"
INTEGER_KINDS = ("BIG", "INT", "SMA", "TIN")
NUMBER_KINDS = INTEGER_KINDS + ("DEC", "DOU", "FLO")

_OBJECT_START = r"^[ \t\n\r]*[{]"
_LIMIT = 2**31 - 1


def parse_sql(payload: str = "payload") -> str:
    """SQL generator that parses a payload once for each row.

    It adds ``_v`` (the payload as a Variant when it is a JSON object), ``json_ok``
    (it is valid JSON) and ``parsed`` (it is an object).  Spark's parser stops after
    the first value, so the payload is parsed as an array's first element, with its
    own length behind it: whatever follows the value hides or moves that length.
    Filters on generated columns stay above the generator, so none repeats the parse.
    """
    whole = (f"coalesce(try_variant_get(j, '$[1]', 'int') = length({payload}) "
             "AND try_variant_get(j, '$[2]', 'variant') IS NULL, false)")
    is_object = f"({whole} AND {payload} RLIKE '{_OBJECT_START}')"
    return (f"inline_outer(transform(array(try_parse_json(concat('[', {payload}, ',', length({payload}), ']'))), "
            f"j -> named_struct('_v', CASE WHEN {is_object} THEN try_variant_get(j, '$[0]', 'variant') END, "
            f"'json_ok', {whole}, 'parsed', coalesce({is_object}, false))))")


def _path(key: str) -> str:
    """JSON path of a (possibly dotted) key: ``a.b`` is field b of object a."""
    return "$" + "".join("." + k if k.isidentifier() else f"['{k}']" for k in key.split("."))


def field_kind(v: str, key: str) -> Column:
    """Kind code of a field (see module docstring); null when ``v`` is null."""
    t = F.expr(f"schema_of_variant(try_variant_get({v}, '{_path(key)}', 'variant'))")
    return F.when(F.col(v).isNotNull(), F.coalesce(F.left(t, F.lit(3)), F.lit(ABSENT)))


def get_as(v: str, key: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get({v}, '{_path(key)}', '{sql_type}')")


def is_absent(kind: Column) -> Column:
    return kind == ABSENT


def is_null(kind: Column) -> Column:
    return kind == NULL


def is_string(kind: Column) -> Column:
    return kind == STRING


def is_integer(kind: Column) -> Column:
    return kind.isin(*INTEGER_KINDS)


def is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS)


def is_object(kind: Column) -> Column:
    return kind == OBJECT


def counter(number: Column) -> Column:
    """A number as a 32-bit counter.  Senders write any number; one that doesn't fit
    counts as the nearest that does, which is beyond every attempt limit."""
    return (F.when(number > _LIMIT, _LIMIT).when(number < -_LIMIT - 1, -_LIMIT - 1).otherwise(number)).cast("int")


# SQL-text forms of the same rules, used to build wide projections in one
# parse (one analysis) instead of one JVM round trip per expression.

def _in(kinds) -> str:
    return ", ".join(f"'{k}'" for k in kinds)


def kind_sql(v: str, key: str) -> str:
    return (f"CASE WHEN {v} IS NOT NULL THEN coalesce(left(schema_of_variant("
            f"try_variant_get({v}, '{_path(key)}', 'variant')), 3), '{ABSENT}') END")


def string_sql(v: str, key: str, kind: str) -> str:
    return f"CASE WHEN {kind} = '{STRING}' THEN try_variant_get({v}, '{_path(key)}', 'string') END"


def number_sql(v: str, key: str, kind: str) -> str:
    return f"CASE WHEN {kind} IN ({_in(NUMBER_KINDS)}) THEN try_variant_get({v}, '{_path(key)}', 'double') END"


def integer_sql(v: str, key: str, kind: str) -> str:
    """An integer field; beyond 32 bits it counts as the nearest value that fits."""
    return (f"CASE WHEN {kind} IN ({_in(INTEGER_KINDS)}) THEN CAST(greatest({-_LIMIT - 1}L, least({_LIMIT}L, "
            f"try_variant_get({v}, '{_path(key)}', 'bigint'))) AS INT) END")
