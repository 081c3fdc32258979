import hashlib
import random

from tastemap.llm import chat
from tastemap.sources.tables import create_small_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows


def turns(spark, data):
    """Build a DataFrame of conversation turns. All conversations in these tests are synthetic."""
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_table(spark, data, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes 𝄞"),
        ("user", "###"),
        ("assistant", "No"),
    ]
    messages.append(("user", ""))
    data = [(1, turn, *row) for turn, row in enumerate(messages)][::-1]
    examples = rows(
        chat.build_prefix_target_examples(
            turns(spark, [*data, (2, 0, "user", "alone")])
        )
    )
    first = "### user:\nHi</turn>\n### assistant:\nYes 𝄞</turn>\n"
    second = first + "### user:\n\\h</turn>\n### assistant:\nNo</turn>\n"
    assert [
        (n, text, text[start : start + length])
        for _, n, text, start, length, _ in examples
    ] == [
        (2, first, "Yes 𝄞"),
        (4, second, "No"),
    ]


def test_arbitrary_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "\n",
        ":\n",
        "b",
        "h",
        "e",
        "n",
        "### assistant:\n",
        "é",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    data = [
        (
            conv_id,
            rng.choice([turn, turn, 3, None]),
            role,
            rng.choice([fuzz_text(), fuzz_text(), None]),
        )
        for conv_id in range(40)
        for turn in range(150 if conv_id == 0 else conv_id % 7)
        for role in [rng.choice(["user", "assistant", "assistant", None, fuzz_text()])]
    ]
    data += [
        *data[-5:],
        (50, 0, "assistant", generate_text(0, 50_000)),
        (None, 0, "assistant", "lost"),
    ]

    expected = []
    for conv_id in sorted({row[0] for row in data} - {None}):
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in data if c == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    examples = chat.build_prefix_target_examples(
        turns(spark, data), keep_unanswered=True
    )
    assert [row[:5] for row in rows(chat.audit_examples(examples))] == expected


def test_empty_input(spark):
    assert chat.audit_examples(
        chat.build_prefix_target_examples(turns(spark, []))
    ).isEmpty()
