"""Chat formatting tests. Conversations are synthetic, and many deliberately try to inject turns."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from rangefold.llm.chat import (
    ChatTemplate,
    format_chats,
    parse_chat,
    summarise_formatted_chats,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import frame, get_physical_plan, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
# Text ending in "=" overlaps with these delimiters, so it needs the strictest escaping.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"assistant": ("=a", "==")}, other=("=o", "=="), reserved=()
)


def reference_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] <"),
        (1, 2, "assistant", "é&#60;"),
        (1, 3, "tool", "42"),
    ]
    [(_, _, text, [span])] = collect_sorted(
        format_chats(frame(spark, TURNS_SCHEMA, rows))
    )
    assert text == (
        "<<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] <[/INST]"
        "[ANS]é&#38;#60;</s>tool[SAYS]42[/SAYS]"
    )
    assert text.encode()[span["start"] :][: span["length"]].decode() == "é&#38;#60;"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), OVERLAPPING_TEMPLATE], ids=["standard", "overlapping"]
)
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<[=&#;\\\n",
        "&#60;",
        "&#38;",
        "&#61;",
        "/s>",
        *EDGE_CASE_TEXTS[1:],
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def random_role():
        return rng.choice(["user", "assistant", "system", None, random_text()])

    chats = [
        [(random_role(), random_text()) for _ in range(n % 9 + 1)] for n in range(200)
    ]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(
        frame(spark, TURNS_SCHEMA, rows), template, turns_per_part=4
    )
    expected = [reference_digests(n, chat) for n, chat in enumerate(chats)]
    assert (
        collect_sorted(
            summarise_formatted_chats(formatted_df, template), *DIGEST_COLUMNS
        )
        == expected
    )
    delimiters = [
        re.findall(template.control_pattern, text)
        for (text,) in collect_sorted(formatted_df, "text")
    ]
    assert sum(map(len, delimiters)) == 2 * len(rows)


def test_parser_returns_null_for_malformed_input(spark):
    malformed = ["[INST]a", "[INST]a</s>", "x[INST]a[/INST]", "[INST]a[/INST]x", None]
    malformed.append("[INST]<s><s>[/INST]")
    texts_df = frame(spark, "text string", [(text,) for text in [*malformed, ""]])
    assert collect_sorted(texts_df, parse_chat(col("text"))) == [(None,)] * len(
        malformed
    ) + [([],)]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, 0, "user", "nobody's"),
        (1, None, "assistant", "last"),
        (1, 5000, "user", "b"),
        (1, 5000, "user", "a"),
        (1, 5000, "user", "a"),
        (1, -1, None, None),
    ]
    turns_df = with_clashing_columns(frame(spark, TURNS_SCHEMA, rows))
    turns_df = turns_df.withColumns(
        {name: lit(7) for name in ("part", "source", "offset", "out")}
    )
    expected_turns = [
        (None, None),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert collect_sorted(
        summarise_formatted_chats(format_chats(turns_df)), *DIGEST_COLUMNS
    ) == [
        reference_digests(None, [("user", "nobody's")]),
        reference_digests(1, expected_turns),
    ]
    assert summarise_formatted_chats(
        format_chats(frame(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_long_conversation_is_split_with_a_single_shuffle(spark):
    chat = [(["user", "assistant"][turn % 2], f"é{turn}") for turn in range(20_000)]
    chat.append(("assistant", "long</s>" * 100_000))
    rows = [(1, turn, *message) for turn, message in enumerate(chat)]
    formatted_df = format_chats(frame(spark, TURNS_SCHEMA, rows))
    plan = get_physical_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert formatted_df.count() == 20
    assert collect_sorted(summarise_formatted_chats(formatted_df), *DIGEST_COLUMNS) == [
        reference_digests(1, chat)
    ]
