"""Tests for reconstructing messages from chat events and formatting them. All conversations are synthetic."""

import hashlib
import random

import pytest

from pagesift.llm.chat import (
    ChatTemplate,
    compute_audit_digests,
    reconstruct_messages,
    format_conversations,
)
from tests.comparison import assert_rows
from tests.llm.made_up import get_physical_plan, runs_python, table

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    log = [
        (0, 0, "start", "user", "Hlelo"),
        (1, 1, "start", "assistant", None),
        (1, 1, "delta", None, "Wrong"),
        (0, 0, "edit", None, "Hello </turn>"),
        (1, 1, "regenerate", None, ""),
        (1, 1, "delta", None, "ha"),
        (1, 1, "delta", None, "ha"),
        (1, 1, "typing", None, "ignored"),
        (2, 2, "start", "user", "never mind"),
        (2, 2, "delete", None, None),
        (2, 2, "delta", None, "late"),
    ]
    events = [
        (7, turn, message_id, seq, *rest)
        for seq, (turn, message_id, *rest) in enumerate(log)
    ]
    result = format_conversations(
        table(spark, events[::-1] * 2, EVENTS_SCHEMA).selectExpr(
            "*", "1 AS segment", "2 AS event"
        )
    )
    formatted = r"<turn>user<text>Hello <\/turn></turn><turn>assistant<text>haha</turn>"
    assert result.collect() == [
        (7, 0, 2, formatted, [(formatted.index("haha"), 4)], True)
    ]
    assert (
        not runs_python(result)
        and get_physical_plan(result).count("Exchange hashpartitioning") == 1
    )


def test_reconstructed_messages_match_replay_of_random_events(spark):
    rng, events, messages = random.Random(8), [], {}
    for seq in range(2000):
        key, text = (
            rng.choice([1, 1, 2, None]),
            rng.randrange(40),
            rng.randrange(2),
        ), f"<{seq}>"
        kind = rng.choice(["start", "edit", "regenerate", "delete", *["delta"] * 6])
        events.append((*key, seq, kind, "user", text))
        previous = messages.get(key, "")
        messages[key] = {
            "delete": None,
            "delta": None if previous is None else previous + text,
        }.get(kind, text)
    rng.shuffle(events)
    result = reconstruct_messages(
        table(spark, events, EVENTS_SCHEMA), segment_turns=8
    ).select("conv_id", "turn", "message_id", "text")
    assert_rows(
        result, [(*key, text) for key, text in messages.items() if text is not None]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "␞:", "<|im_end|>")]
)
def test_adversarial_texts_round_trip_across_segments(spark, template):
    rng = random.Random(9)
    fragments = [
        *template.controls,
        *(c[1:] for c in template.controls),
        *"\\\\<\n\r$1\U0001f600",
        "### Assistant: ",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", template.end, None]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(300)
    ] + [("assistant", "long " * 100_000), ("assistant", None)]
    events = [
        (1, None if n == 301 else n - 5, n, None, "start", *turn)
        for n, turn in enumerate(turns)
    ]
    segments = format_conversations(
        table(spark, events, EVENTS_SCHEMA), template, segment_turns=64
    )
    rows = segments.collect()
    assert len(rows) == 7 and all(
        row.formatted.count(c) == row.n_turns for row in rows for c in template.controls
    )

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    expected = (
        1,
        302,
        digests[0],
        len(assistant_text),
        digests[1],
        sum(len(row.formatted) for row in rows),
    )
    assert compute_audit_digests(segments, template).collect() == [expected]


def test_tied_turns_sort_deterministically_and_loss_spans_can_include_end_marker(spark):
    events = [
        (1, 0, 1, 0, "start", "assistant", "b"),
        (1, 0, 2, 0, "start", "assistant", "a"),
    ]
    row = format_conversations(
        table(spark, events, EVENTS_SCHEMA), ChatTemplate(train_on_end=True)
    ).first()
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a</turn>", "b</turn>"]


@pytest.mark.parametrize(
    "controls", [("###", "<b>", "<c>"), ("<a>", "<a>b", "<c>"), ("<a>", "\n", "<c>")]
)
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(*controls)


def test_empty_log(spark):
    assert (
        compute_audit_digests(
            format_conversations(table(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )
