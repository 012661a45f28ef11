"""Tests for quote-based reply linking on threads with a known structure. All messages are synthetic."""

import random
import re
import textwrap

import pytest

from greenledger.llm.conversations import link_conversations
from tests.llm.corpus import LONG_TEXT, generate_text, add_conflicting_columns
from tests.support import create_df, get_physical_plan

SCHEMA = "message_id string, sent_at long, role string, text string"
QUESTION = (
    "Does the old linden by the mill still stand? I saw it last in the wet spring."
)
ANSWER = "It stands, but it has lost a large branch."

THREADS = [
    ("question", 1, "user", QUESTION),
    (
        "answer",
        2,
        "assistant",
        f"Today Kim wrote:\r\n\r\n> DOES the old linden\r\n>{QUESTION[19:]}\r\n\r\n{ANSWER}",
    ),
    (
        "trimmed",
        3,
        "user",
        "> I saw it last in the wet spring.\nSo did I.\n> ...\nIt was in bloom.",
    ),
    ("nested", 4, "user", f"What a pity.\n\n> {ANSWER}\n> Kim wrote:\n> > {QUESTION}"),
    (
        "orphan",
        5,
        "user",
        f"> This message was never stored anywhere.\n>> {ANSWER}\nAgreed.",
    ),
    ("thanks 1", 6, "user", f"Thanks!\n> {ANSWER}"),
    ("thanks 2", 7, "user", "Thanks!\n> What a pity."),
    ("welcome", 8, None, f"You are welcome.\n> Thanks!\n>> {ANSWER}"),
    ("too early", 0, "user", f"> {ANSWER}\nNobody has said that yet."),
    ("tie a", 9, "user", "Said in the same second."),
    ("tie b", 9, "user", "> Said in the same second.\nSaid in the same second."),
    ("timeless", None, "user", LONG_TEXT),
    ("to timeless", 10, "user", textwrap.indent(LONG_TEXT, "> ") + "\nThat was long."),
    ("undated 1", None, "user", "Nobody knows when this was asked."),
    ("undated 2", None, "user", "> Nobody knows when this was asked.\nNor answered."),
    ("dated", 10, "user", "> Nobody knows when this was asked.\nBut this was today."),
    ("question", 1, "user", QUESTION),
    ("question", 99, "user", "A later row with a used key."),
    ("null", 11, None, None),
    ("empty", 11, "user", ""),
    ("marks", 11, "user", ">\n> >"),
    (None, 12, "user", f"> {ANSWER}\nNo key."),
    (
        "park",
        20,
        "user",
        "Is the park open? We would like to bring the children and their old dog on Sunday. Any fee?",
    ),
    ("sentence", 21, "user", "> Is the park open?\nIt is."),
    (
        "line",
        22,
        "user",
        "> like to bring the children and their old dog on\nOn a leash.",
    ),
    ("rare", 23, "user", "> Any fee?\nNone."),
    *((f"polite {i}", 24, "user", f"Many thanks. Note {i} is done.") for i in range(5)),
    ("common", 25, "user", "> Many thanks.\nWho said that?"),
    (
        "stray",
        26,
        "user",
        "> A lost message that says to bring the children and much else besides.\nWhere is it?",
    ),
]


def generate_reply_tree(size: int) -> tuple[list[tuple], dict]:
    """Return the messages and parent mapping of a thread with a long reply chain and one high-fan-out message."""
    rng, parents = random.Random(5), {0: None}
    parents |= {i: i - 1 if i < 20 else rng.choice([3, i // 2]) for i in range(1, size)}
    bodies = {i: generate_text(i, 15) for i in parents} | {None: ""}
    quotes = {
        i: textwrap.indent(textwrap.fill(bodies[parent], 30), "> ")
        for i, parent in parents.items()
    }
    return [
        (f"t{i}", 100 + i, "user", f"{quotes[i]}\n{bodies[i]}") for i in parents
    ], parents


def generate_interleaved_threads(size: int) -> list[tuple[str, str]]:
    """Generate (quote, body) pairs that quote all or part of a random earlier message. Some bodies are duplicates."""
    rng, messages = random.Random(9), []
    for i in range(size):
        seed = rng.choice([i] * 9 + [i // 2])
        body = " ".join(
            generate_text(f"{seed}.{part}", 4 + (seed + part) % 9).replace(" ", "x ")
            + "."
            for part in range(4)
        )
        words = (
            rng.choice(messages)[1].split()
            if i % 10
            else generate_text(f"lost {i}", 20).split()
        )
        start = rng.randrange(len(words) - 4)
        excerpt = words[start : start + rng.randint(4, 10)]
        messages.append(
            (
                rng.choice(
                    [" ".join(words), " ".join(words).split(".")[0], " ".join(excerpt)]
                ),
                body,
            )
        )
    return messages


INTERLEAVED_THREADS = generate_interleaved_threads(300)
INTERLEAVED_MESSAGES = [
    (f"m{n}", 10_000 + n, "user", f"> {quote.upper()}\n{body}")
    for n, (quote, body) in enumerate(INTERLEAVED_THREADS)
]
TREE, PARENTS = generate_reply_tree(200)
# Two heavily duplicated messages; a naive join would produce four million pairs.
BOILERPLATE_MESSAGES = [
    (f"s{n}", 1000 + n, "user", "> Hello there!\nHi." if n % 2 else "Hello there!")
    for n in range(4000)
]


@pytest.fixture(scope="module")
def linked(cluster) -> dict:
    result_df = link_conversations(
        add_conflicting_columns(
            create_df(
                cluster,
                SCHEMA,
                THREADS + TREE + BOILERPLATE_MESSAGES + INTERLEAVED_MESSAGES,
            )
        )
    )
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len(THREADS) - 2 + len(TREE) + len(BOILERPLATE_MESSAGES) + len(
        INTERLEAVED_MESSAGES
    )
    assert not re.search("Python|InArrow|Cartesian", get_physical_plan(result_df))
    return {row["message_id"]: row for row in rows}


@pytest.mark.parametrize(
    ("message", "conversation", "position", "turn", "parent", "text"),
    [
        ("question", "question", 0, 0, None, QUESTION),
        ("answer", "question", 1, 1, "question", ANSWER),
        ("trimmed", "question", 2, 1, "question", "So did I.\nIt was in bloom."),
        ("nested", "question", 3, 2, "answer", "What a pity."),
        ("orphan", "question", 4, 2, "answer", "Agreed."),
        ("thanks 1", "question", 5, 2, "answer", "Thanks!"),
        ("thanks 2", "question", 6, 3, "nested", "Thanks!"),
        ("welcome", "question", 7, 3, "thanks 1", "You are welcome."),
        ("too early", "too early", 0, 0, None, "Nobody has said that yet."),
        ("tie b", "tie a", 1, 1, "tie a", "Said in the same second."),
        ("to timeless", "timeless", 1, 1, "timeless", "That was long."),
        ("undated 2", "undated 1", 1, 1, "undated 1", "Nor answered."),
        ("dated", "undated 1", 2, 1, "undated 1", "But this was today."),
        ("null", "null", 0, 0, None, ""),
        ("empty", "empty", 0, 0, None, ""),
        ("marks", "marks", 0, 0, None, ""),
        (None, None, None, 0, None, "No key."),
        ("sentence", "park", 1, 1, "park", "It is."),
        ("line", "park", 2, 1, "park", "On a leash."),
        ("rare", "park", 3, 1, "park", "None."),
        ("common", "common", 0, 0, None, "Who said that?"),
        ("stray", "stray", 0, 0, None, "Where is it?"),
    ],
)
def test_links_message_to_expected_thread_position(
    linked, message, conversation, position, turn, parent, text
):
    actual = [
        linked[message][name]
        for name in ("conversation_id", "position", "turn", "parent_id", "text")
    ]
    assert actual == [conversation, position, turn, parent, text]


def test_reconstructs_reply_tree_in_topological_order(linked):
    for i, parent in list(PARENTS.items())[1:]:
        reply = linked[f"t{i}"]
        original = linked[f"t{parent}"]
        assert (reply["conversation_id"], reply["parent_id"], reply["text"]) == (
            "t0",
            f"t{parent}",
            generate_text(i, 15),
        )
        assert (
            reply["turn"] == original["turn"] + 1
            and reply["position"] > original["position"]
        )


def test_parents_match_brute_force(linked):
    def normalize(text: str) -> str:
        return f" {text.replace('.', '')} "

    for i, (quote, _) in enumerate(INTERLEAVED_THREADS):
        candidates = [
            f"m{n}"
            for n, (_, body) in enumerate(INTERLEAVED_THREADS[:i])
            if normalize(quote) in normalize(body)
        ]
        assert linked[f"m{i}"]["parent_id"] == (candidates[-1] if candidates else None)


def test_boilerplate_quote_links_to_latest_occurrence(linked):
    assert all(
        linked[f"s{i}"]["parent_id"] == f"s{i - 1}"
        for i in range(1, len(BOILERPLATE_MESSAGES), 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert link_conversations(create_df(spark, SCHEMA, [])).isEmpty()
