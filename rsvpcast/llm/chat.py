"""Training examples from conversations, one per assistant turn.

Each turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. An example holds all turns up to an assistant's
reply, and only that reply is trained on. Marks that occur inside roles or texts
are escaped reversibly, so a text can't end its own turn.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Written for ``<|`` and, in roles, for a line break. Backslashes are doubled
# first, so neither occurs in escaped text by itself.
OPEN, BREAK = "<\\|", "<\\n|"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit(OPEN))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", trained: str = "assistant") -> DataFrame:
    """(conversation, example, formatted, loss_start, loss_chars) for every ``trained`` turn.

    ``loss_start`` and ``loss_chars`` give the reply's place in ``formatted``, in
    code points from 0. Turns after the last reply form one more example without
    a trained part, so that no turn is lost. Null roles and texts count as empty;
    turns with equal numbers are ordered by role and text, and repeated rows
    stay. Rows with a null conversation form one conversation.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    talks = turns.groupBy(conversation).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def head(t: Column) -> Column:
        return F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))

    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == trained).alias("trained"), head(t).alias("head"), escape(t["text"]).alias("body")))
    talks = talks.select(conversation, written.alias("turns"))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get(F.col("turns"), i)["trained"] | (i == last))
    examples = talks.select(conversation, "turns", F.posexplode(ends).alias("example", "upto"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("upto")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    reply = F.get(F.col("turns"), F.col("upto"))
    examples = examples.select(conversation, "example", F.concat(before, reply["head"]).alias("before"), reply.alias("reply"))
    return examples.select(
        conversation, "example", F.concat("before", "reply.body", F.lit(END)).alias("formatted"),
        F.length("before").alias("loss_start"), F.when(F.col("reply.trained"), F.length("reply.body")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(
            unescape(F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(text).alias("text"))

    parts = F.split(formatted, F.lit(r"<\|im_end\|>\n"), -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text that an example trains on."""
    return unescape(F.substring(formatted, loss_start + 1, loss_chars))
