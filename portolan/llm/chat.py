"""Turning conversations into training examples, one for each reply, in SQL functions alone.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Where a text itself holds one of the two markers, a backslash is put after the ``<``; one that
already has backslashes there gets one more. No text can thus open or close a turn, and every other
text stays as it is. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import let
from portolan.operators.sizing import get_parallelism

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_TASK = 256

_MARKER_LOOKAHEAD = r"(?=\\*+\|im_(?:start|end)\|>)"


def escape_markers(text: Column) -> Column:
    """Disarm the turn markers in a text."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape_markers(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def expand_replies(
    turns: DataFrame,
    *,
    reply_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
    task_turns: int = TURNS_PER_TASK,
) -> DataFrame:
    """One example per reply, holding all turns up to it, with only that reply under the loss mask.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Returns
    ``conv_id``, the example's ``n_turns``, whether it ``is_whole`` conversation, its ``text``, and
    the mask from ``loss_start`` up to ``loss_stop`` in code points from 0. With
    ``keep_unanswered``, turns after the last reply make one more example, whose mask is empty.

    Null roles and texts are empty. Turns are ordered by number, null last, and then by role and
    text; a repeated row is a further turn. Rows without a ``conv_id`` form one conversation. The
    turns are shuffled before they are multiplied. A task holds one conversation at a time,
    which is no larger than its longest example. No text is cut, and an empty table stays empty.

    A conversation's examples grow with the square of its length, so those of one with more than
    ``task_turns`` turns are shared out among several tasks.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        header.alias("header"),
    )
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render(one: Column) -> Column:
        return F.concat(
            one["header"], escape_markers(one["text"]), F.lit(TURN_END + "\n")
        )

    def target(one: Column, at: Column) -> Column:
        chars = F.length(escape_markers(one["text"])) + len(TURN_END) * train_end_marker
        trained = F.when(one["role"] == reply_role, chars)
        return F.struct((at + 1).alias("n_turns"), trained.alias("trained"))

    rendered = ordered.select(
        "conv_id",
        F.transform("turns", render).alias("rendered"),
        F.transform("turns", target).alias("targets"),
    )
    if (
        not turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > task_turns)
        .isEmpty()
    ):
        rendered = _split_long_conversations(rendered, task_turns)
    is_whole = F.col("n_turns") == F.size("rendered")
    examples = (
        rendered.select("conv_id", "rendered", F.inline("targets"))
        .filter(F.isnotnull("trained") | (is_whole & F.lit(keep_unanswered)))
        .withColumn("text", F.concat_ws("", F.slice("rendered", 1, F.col("n_turns"))))
    )
    stop = F.length("text") - 1 - len(TURN_END) * (not train_end_marker)
    return examples.select(
        "conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        "text",
        (stop - F.coalesce("trained", F.lit(0))).alias("loss_start"),
        stop.alias("loss_stop"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example."""

    def parse(written: Column) -> Column:
        header = F.substring_index(written, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        said = unescape_markers(F.substr(written, F.length(header) + 2))
        return F.struct(role.alias("role"), said.alias("text"))

    parts = F.split(text, re.escape(TURN_END) + "\n")
    return F.transform(F.filter(parts, lambda part: part != ""), parse)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trained text, as read back from examples.

    Compared with digests of the input, they prove that formatting lost and leaked nothing. The
    examples must include the unanswered turns.
    """

    def digest(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
        )
        sha256 = F.sha2(F.concat_ws("", lines), 256)
        return F.struct(
            F.size(turns).cast("bigint").alias("n_turns"), sha256.alias("turns_sha256")
        )

    trained = unescape_markers(
        F.expr("substring(text, loss_start + 1, loss_stop - loss_start)")
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", trained.alias("trained")))
    )
    whole = F.when(F.col("is_whole"), let(parse_turns(F.col("text")), digest))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max(whole).alias("whole"),
            F.concat_ws("", replies["trained"]).alias("trained"),
            F.expr("sum(length(text)) AS formatted_chars"),
            F.expr("count(*) AS n_examples"),
        )
        .selectExpr(
            "conv_id",
            "whole.*",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def _split_long_conversations(conversations: DataFrame, task_turns: int) -> DataFrame:
    """Copy each long conversation to several tasks, and deal its ``targets`` out among them."""
    tasks = get_parallelism(conversations)
    is_long = F.size("targets") > task_turns
    shares = F.least(F.ceil(F.size("targets") / task_turns).cast("int"), F.lit(tasks))

    def is_own(target: Column) -> Column:
        return F.pmod(F.xxhash64(target["n_turns"]), shares) == F.col("share")

    copies = (
        conversations.filter(is_long)
        .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
        .repartitionById(tasks, F.pmod(F.hash("conv_id"), tasks) + F.col("share"))
        .withColumn("targets", F.filter("targets", is_own))
    )
    return conversations.filter(~is_long).unionByName(copies.drop("share"))
