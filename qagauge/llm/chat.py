"""Chat formatting by relational means: sort, merge, join.

A conversation's turns are collected, sorted and written as

    <|im_start|>role
    text<|im_end|>

Adjacent turns of one role share a block, their texts set apart by
``<|im_next|>``, so the original turns can be read back.  Control strings
inside texts, these and those of other common templates, are broken up by a
backslash after their first character, and backslashes are doubled; nothing is
lost.  ``loss_spans`` marks the character ranges of the texts to learn from.

Defined results: turns sort by turn, then role, then text, nulls first; a null
text or role is empty; repeated rows are turns of their own; rows without a
conversation id form one conversation without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
_CONTROL = r"(<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Break up control strings so that none is left in the text."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: drop single backslashes after a bracket, halve the rest."""
    return F.replace(F.regexp_replace(text, r"(?<=[<\[])\\(?=[^\\])", ""), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    for plain, safe in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(safe))
    return role


def _unescape_role(role: Column) -> Column:
    for safe, plain in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        role = F.replace(role, F.lit(safe), F.lit(plain))
    return role


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``:
    conv_id, formatted, loss_spans (start from 1, length)."""
    sorted_turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    def piece(turn: Column, k: Column) -> Column:
        before = F.get(F.col("turns"), k - 1)["role"]
        merged = before.eqNullSafe(turn["role"])
        head = F.when(merged, F.lit(NEXT)).otherwise(F.concat(
            F.when(k > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN), _escape_role(turn["role"]), F.lit("\n")))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"),
                        (turn["role"] == learn_from).alias("learn"))

    def measure(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["head"])
        size = F.length(piece["body"])
        spans = F.when(piece["learn"], F.concat(done["spans"], F.array(
            F.struct((start + 1).alias("start"), size.alias("length"))))).otherwise(done["spans"])
        return F.struct((start + size).alias("end"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
            .select("conv_id", F.transform("turns", piece).alias("pieces"))
            .select("conv_id",
                    F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), ""),
                             F.lit(CLOSE)).alias("formatted"),
                    F.aggregate("pieces", nothing, measure)["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The original turns, as an array of role and text, from a formatted conversation."""
    inner = formatted.substr(F.lit(len(OPEN) + 1), F.length(formatted) - len(OPEN) - len(CLOSE))

    def block_turns(block: Column) -> Column:
        role = _unescape_role(F.substring_index(block, "\n", 1))
        body = block.substr(F.instr(block, "\n") + 1, F.length(block))
        return F.transform(F.split(body, r"<\|im_next\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(inner, r"<\|im_end\|>\n<\|im_start\|>", -1)
    return F.flatten(F.transform(blocks, block_turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, all read back from the output."""
    turns = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.col("formatted").substr(s["start"], s["length"]))), "")
    return (formatted.withColumns({"read": turns, "learned": learned})
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
