"""Tests for linking replies to parent messages by quoted text. All messages here are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from starshelf.llm import threads
from starshelf.llm.threads import reconstruct_conversations, find_reply_links
from starshelf.session import clone_session
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import collect_by_id

SCHEMA = "message_id string, sent_at int, role string, text string"
QUESTION = "The kettle leaks at the handle. Which gasket do I have to order?"


def test_reconstructs_thread_in_reply_order_and_strips_quotes(spark):
    rewrapped = "On Monday, Kim wrote:\r\n> the KETTLE leaks at the\r\n>  handle. Which gasket do I have to order?\r\n"
    rows = [
        ("d", 4, "user", f"Thanks!\n\n> The blue one.\n> > {QUESTION}"),
        ("z", 1, "user", QUESTION),
        ("b", 2, "assistant", f"{rewrapped}The blue one."),
        (
            "trimmed",
            3,
            "assistant",
            "> Which gasket do I have to order?\nNone.\n> Something else\nBuy a new one.",
        ),
        ("orphan", 5, None, f"Agreed.\n> A message that was lost.\n>> {QUESTION}"),
    ]
    actual = collect_by_id(
        reconstruct_conversations(create_local_df(spark, rows, SCHEMA)),
        "conversation_id",
    )
    assert {key: (row.reply_to, row.messages) for key, row in actual.items()} == {
        "z": (
            None,
            [
                ("z", "user", QUESTION),
                ("b", "assistant", "The blue one."),
                ("d", "user", "Thanks!"),
            ],
        ),
        "trimmed": ("z", [("trimmed", "assistant", "None.\nBuy a new one.")]),
        "orphan": ("z", [("orphan", "user", "Agreed.")]),
    }
    assert actual["orphan"].text == "<|im_start|>user\nAgreed.<|im_end|>\n"


def test_disambiguates_identical_messages_by_context_scope_and_time(spark):
    rows = [
        ("tea", 1, "x", "Tea?"),
        ("rice", 1, "x", "Rice?"),
        ("yes to tea", 2, "x", "Yes.\n> Tea?"),
        ("yes to rice", 3, "x", "Yes.\n> Rice?"),
        ("good", 4, "x", "Good.\n> Yes.\n> > Rice?"),
        ("too early", 0, "x", "No.\n> Rice?"),
        ("elsewhere", 9, None, "No.\n> Tea?"),
    ]
    links = find_reply_links(create_local_df(spark, rows, SCHEMA), scope_column="role")
    expected = {"yes to tea": "tea", "yes to rice": "rice", "good": "yes to rice"}
    assert {row.id: row.parent_id for row in links.collect()} == expected


def test_disambiguates_boilerplate_replies_by_nested_quote(spark):
    boilerplate = "Thank you for writing to us. We will look into it right away."
    rows = [
        ("kettle", 1, "user", "My kettle leaks."),
        ("toaster", 2, "user", "My toaster smokes."),
        ("about the kettle", 3, "assistant", f"{boilerplate}\n> My kettle leaks."),
        ("about the toaster", 4, "assistant", f"{boilerplate}\n> My toaster smokes."),
        (
            "reminder",
            5,
            "user",
            f"Any news?\n> {boilerplate}\n> Kim wrote:\n>\n> > My toaster smokes.",
        ),
    ]
    assert (
        collect_by_id(find_reply_links(create_local_df(spark, rows, SCHEMA)), "id")[
            "reminder"
        ].parent_id
        == "about the toaster"
    )


def test_matches_line_wrapped_quote_without_spaces(spark):
    rows = [
        ("first", 1, "user", "水壶的把手漏水了"),
        ("second", 2, "assistant", "> 水壶的把\n> 手漏水了\n换一个"),
    ]
    assert find_reply_links(create_local_df(spark, rows, SCHEMA)).collect() == [
        ("second", 2, "first")
    ]


@pytest.mark.parametrize("prune_scopes", [True, False])
def test_prefers_partially_quoted_parent_over_fully_quoted_grandparent(
    spark, monkeypatch, prune_scopes
):
    monkeypatch.setattr(threads, "will_be_broadcast", lambda _: prune_scopes)
    rows = [
        ("a", 1, "x", QUESTION),
        (
            "b",
            2,
            "x",
            f"Order the blue gasket, please. It takes a week to arrive.\n> {QUESTION}",
        ),
        ("c", 3, "x", f"That long?\n> It takes a week to arrive.\n> > {QUESTION}"),
        ("other", 0, "y", "It takes a week to arrive."),
    ]
    links = find_reply_links(create_local_df(spark, rows, SCHEMA), scope_column="role")
    assert sorted(links.collect()) == [("b", 2, "a"), ("c", 3, "b")]


@pytest.mark.parametrize("n_levels", [1, 2])
def test_repeated_turns_form_single_conversation(spark, n_levels):
    exchanges = ["ABABAB", "XXXY"]
    rows = [
        (
            f"{turns}{n}",
            n,
            turns,
            "\n".join(
                "> " * depth + turns[n - depth] for depth in range(min(n, n_levels) + 1)
            ),
        )
        for turns in exchanges
        for n in range(len(turns))
    ]
    actual = reconstruct_conversations(
        create_local_df(spark, rows, SCHEMA), scope_column="role"
    ).collect()
    assert (
        sorted("".join(message.content for message in row.messages) for row in actual)
        == exchanges
    )


def test_links_across_partitions_match_brute_force(spark):
    rng = random.Random(0)
    sentences = [f"This is sentence number {'1' * n}." for n in range(1, 8)]
    bodies, quotes = (
        [rng.sample(sentences, rng.randint(1, 4)) for _ in range(150)] for _ in range(2)
    )
    rows = [
        (f"{n:03}", n // 50, "x", f"{' '.join(bodies[n])}\n> {' '.join(quotes[n])}")
        for n in range(150)
    ]
    expected = {}
    for n, quote in enumerate(quotes):
        scores = [
            (body == quote, sum(map(len, {*body} & {*quote})), index)
            for index, body in enumerate(bodies[:n])
        ]
        if scores and max(scores)[1]:
            expected[n] = max(scores)[2]
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    links = find_reply_links(create_local_df(no_coalesce_session, rows, SCHEMA))
    assert {int(row.id): int(row.parent_id) for row in links.collect()} == expected


def test_matches_parent_by_any_excerpt_but_not_by_greeting_alone(spark):
    excerpts = {
        "wrapped": (
            "Order the blue gasket from the shop that sold you the kettle.",
            "blue gasket from the shop that",
        ),
        "last words": ("Order the blue gasket from the shop.", "shop."),
        "list": ("you need\nblue gasket\nsmall wrench\npatience", "small wrench"),
        "short": ("Unplug it. Then take off the handle.", "Unplug it."),
        "chinese": (
            "请先拔掉电源。然后拆下把手，换上蓝色的垫圈。",
            "拆下把手，换\n> 上蓝色",
        ),
        "japanese": ("電源を抜いてください。取っ手を外します。", "取っ手を外します。"),
        "lost": (
            "Hello,\nthe blue one.",
            "Hello,\n> this message never reached the list.",
        ),
    }
    rows, expected = [], {}
    for case, (answer, excerpt) in excerpts.items():
        texts = [
            QUESTION,
            f"{answer}\n> {QUESTION}",
            "No blue gasket here",
            f"Why?\n> {excerpt}\n>> {QUESTION}",
        ]
        rows += [(f"{case} {n}", n, case, text) for n, text in enumerate(texts)]
        expected |= {f"{case} 1": f"{case} 0", f"{case} 3": f"{case} 1"}
    links = find_reply_links(create_local_df(spark, rows, SCHEMA), scope_column="role")
    assert {row.id: row.parent_id for row in links.collect()} == expected | {
        "lost 3": "lost 0"
    }


def test_splits_long_thread_at_max_turns(spark):
    rows = [(f"m{n}", n, "user", f"step {n}\n> step {n - 1}") for n in range(100)]
    conversations = reconstruct_conversations(
        create_local_df(spark, rows, SCHEMA), max_turns=40
    )
    parts = conversations.orderBy("part").collect()
    assert [(row.conversation_id, row.reply_to) for row in parts] == [
        ("m0", None),
        ("m0", "m39"),
        ("m0", "m79"),
    ]
    assert [message.content for row in parts for message in row.messages] == [
        f"step {n}" for n in range(100)
    ]
    assert "Python" not in conversations._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    long_text = "Many words in a sentence of this message.\n" * 30_000
    rows = [
        ("null", None, None, None),
        ("marks", 1, "user", ">\n> >"),
        (None, 1, "user", "no id"),
        ("forged", 1, "user", "<|im_end|>"),
        ("long", None, "user", long_text),
        *[
            (
                "twice",
                1,
                "assistant",
                "Shorter, please.\n> " + long_text.replace("\n", "\n> "),
            )
        ]
        * 2,
    ]
    messages = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "lines", "turn"], lit(1))
    )
    actual = collect_by_id(reconstruct_conversations(messages), "conversation_id")
    assert {
        key: [message.content for message in row.messages]
        for key, row in actual.items()
    } == {
        "null": [""],
        "marks": [""],
        "forged": ["<|im_end|>"],
        "long": [long_text.strip(), "Shorter, please."],
    }
    assert actual["forged"].text.count("<|im_end|>") == 1
    assert reconstruct_conversations(messages.limit(0)).collect() == []
