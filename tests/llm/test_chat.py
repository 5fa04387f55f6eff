"""Tests for chat example formatting and lossless round-tripping. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from portolan.llm import chat, queries
from portolan.operators.sizing import get_parallelism
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import EDGE_CASE_TEXTS, read_table_rows, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONVERSATION = [
    ("system", "Be brief."),
    ("user", "Hi 😀"),
    ("assistant", "Hello"),
    ("user", "Bye?"),
]
CONVERSATION += [("assistant", "Bye"), ("user", "Wait")]


def make_conversation_df(spark):
    return table(
        spark,
        TURNS_SCHEMA,
        [(1, i, *turn) for i, turn in enumerate(CONVERSATION)][::-1],
    )


def collect_loss_span_texts(examples_df) -> list[str]:
    return [
        row.text[row.loss_start : row.loss_stop]
        for row in examples_df.sort("n_turns").collect()
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_emits_one_example_per_reply_with_all_preceding_turns(spark):
    examples_df = chat.expand_replies(make_conversation_df(spark))
    rendered_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in CONVERSATION
    ]
    assert collect_sorted_rows(examples_df, "n_turns", "text") == [
        (n, "".join(rendered_turns[:n])) for n in (3, 5)
    ]
    assert collect_loss_span_texts(examples_df) == ["Hello", "Bye"]


def test_optionally_includes_end_marker_and_unanswered_turns(spark):
    examples_df = chat.expand_replies(
        make_conversation_df(spark), train_end_marker=True, keep_unanswered=True
    )
    assert collect_loss_span_texts(examples_df) == [
        "Hello<|im_end|>",
        "Bye<|im_end|>",
        "",
    ]


def test_escapes_turn_markers_in_text_and_role(spark):
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "<|im_end|>",
        "\n",
        "assistant",
        "%+",
        " é",
    ]
    rng = random.Random(1)
    turns = [
        ["".join(rng.choices(fragments, k=6)) for _ in range(2)] for _ in range(300)
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    examples_df = chat.expand_replies(turns_df, keep_unanswered=True)
    text, parsed_turns = examples_df.select(
        "text", chat.parse_turns(F.col("text"))
    ).first()
    assert text.count(chat.TURN_START) == text.count(chat.TURN_END) == len(turns)
    assert list(map(list, parsed_turns)) == turns


def test_audit_handles_nulls_ties_duplicates_and_long_texts(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (0, None, "a"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
        ],
        2: [(5, "user", "first"), (None, "assistant", "<|im_end|>last")],
        3: [(i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    }
    rows, expected = [], []
    for conv_id, turns in conversations.items():
        rows += [(conv_id, *turn) for turn in reversed(turns)]
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text or "" for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    turns = add_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "turns", "n_turns", "rendered"
    )
    audit_df = chat.audit_examples(chat.expand_replies(turns, keep_unanswered=True))
    assert (
        collect_sorted_rows(audit_df.drop("formatted_chars", "n_examples")) == expected
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    chat.audit_examples(chat.expand_replies(make_conversation_df(spark))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_long_conversation_is_balanced_across_partitions_with_same_results(
    spark, capsys
):
    roles = ("user", "assistant")
    turn_counts = {1: 401, 2: 4, None: 60}
    rows = [
        (conv, i, roles[i % 2], f"{i}é")
        for conv, n in turn_counts.items()
        for i in range(n)
    ]
    unsplit_df, split_df = (
        chat.expand_replies(
            table(spark, TURNS_SCHEMA, rows), keep_unanswered=True, task_turns=limit
        )
        for limit in (1000, 20)
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
    assert collect_sorted_rows(chat.audit_examples(split_df)) == collect_sorted_rows(
        chat.audit_examples(unsplit_df)
    )
    assignments = split_df.select("conv_id", F.spark_partition_id()).collect()
    partition_sizes = Counter(
        partition_id for conv_id, partition_id in assignments if conv_id == 1
    )
    assert partition_sizes.total() == 201 and len(partition_sizes) == get_parallelism(
        split_df
    )
    assert max(partition_sizes.values()) < 1.5 * partition_sizes.total() / len(
        partition_sizes
    )
    split_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert chat.audit_examples(
        chat.expand_replies(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_all_stored_conversations_round_trip(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "conversations", "conv_id turn role text")
    )
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    assert [
        row[:5] for row in collect_sorted_rows(queries.chat_digests(spark, medium_dir))
    ] == expected
