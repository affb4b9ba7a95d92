"""Training examples from conversations: every assistant turn with all turns before it.

An example is one string. Only the reply that it ends with is trained on; its place is given as a span of code points. The
template marks users' turns as ``[INST]..[/INST]``, names other roles as in ``[ROLE]system[/ROLE]..</s>``, and ends replies
with ``</s>``. Control strings inside texts and role names get a backslash after their bracket (one more than they had), so they
mark nothing and can be read back exactly.

A conversation that does not end with a reply gives one more example, which holds all its turns and trains nothing. So the
last example of a conversation always holds the whole of it, and :func:`read_examples` can restore every turn.

Defined results: turns are ordered by number, those without one first, then by role and text. A null text or role counts as
empty. Repeated rows are turns of their own. Empty replies are examples with an empty span. Other columns are ignored. One
example is one row, so it has to fit into a task's memory; examples are made one at a time and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?(?:INST|ROLE)\]|/?s>)"
#: A turn as the template writes it: a user's text; or a role and its text; or a reply.
TURN_PATTERN = r"(?s)\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>|(.*?)</s>"
END = "</s>"


def escape(text: Column) -> Column:
    """The text with one more backslash inside every control string."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def _marked(turn: Column) -> Column:
    """One turn in the template's form."""
    text = escape(turn["text"])
    return (F.when(turn["role"] == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
            .when(turn["role"] == "assistant", F.concat(text, F.lit(END)))
            .otherwise(F.concat(F.lit("[ROLE]"), escape(turn["role"]), F.lit("[/ROLE]"), text, F.lit(END))))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per example of ``turns`` (``conv_col``, ``turn``, ``role``, ``text``).

    Returns ``conv_col``, ``target`` (the number of the reply among the conversation's turns, from 0; for the example that
    trains nothing, the number of turns), ``formatted``, and ``loss_start`` and ``loss_end``, the span of the trainable reply.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(row)).alias("found"))
    parts = grouped.select(conv_col, F.transform("found", _marked).alias("parts"),
                           F.transform("found", lambda t: t["role"] == "assistant").alias("replies"))
    numbers = F.sequence(F.lit(0), F.size("replies"))
    targets = F.filter(numbers, lambda i: F.coalesce(F.get("replies", i), ~F.element_at("replies", -1)))
    chosen = parts.select(conv_col, "parts", F.explode(targets).alias("target"))
    examples = chosen.select(conv_col, "target", F.array_join(F.slice("parts", 1, F.col("target") + 1), "").alias("formatted"),
                             F.length(F.get("parts", "target")).alias("reply"))
    end = F.length("formatted") - F.when(F.col("reply").isNull(), 0).otherwise(len(END))
    start = F.length("formatted") - F.coalesce("reply", F.lit(0))
    return examples.select(conv_col, "target", "formatted", start.alias("loss_start"), end.alias("loss_end"))


def read_examples(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The conversations that examples were made of.

    Returns ``conv_col``, ``turns`` (an array of role and text, in order), ``replies`` (the trainable text of every example
    that has one, in order) and ``formatted_chars``, the length of all examples together.
    """
    reply = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    trained = examples.select(conv_col, "target", "formatted", F.when(F.col("formatted").endswith(END) & F.col("loss_end").__lt__(
        F.length("formatted")), unescape(reply)).alias("reply"))
    whole = trained.groupBy(conv_col).agg(
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("target", "reply")))).alias("replies"),
        F.max_by("formatted", "target").alias("formatted"), F.sum(F.length("formatted")).alias("formatted_chars"))
    marked = F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(0))
    group = lambda turn, i: F.regexp_extract(turn, TURN_PATTERN, i)
    role = lambda t: F.when(t.startswith("[INST]"), "user").when(t.startswith("[ROLE]"), unescape(group(t, 2))).otherwise("assistant")
    text = lambda t: unescape(F.concat(group(t, 1), group(t, 3), group(t, 4)))
    return whole.select(conv_col, F.transform(marked, lambda t: F.struct(role(t).alias("role"), text(t).alias("text"))).alias("turns"),
                        F.col("replies.reply").alias("replies"), "formatted_chars")
