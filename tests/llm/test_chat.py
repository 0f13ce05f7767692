"""Round-trip tests for chat templates. All conversations are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import chat_template
from rainledger.llm.chat import format_conversations, build_examples, audit_examples
from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpus import documents

TURNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
FRAGMENTS = [
    "<turn>",
    "<turn-text>",
    "</turn>\n",
    "<",
    "/turn",
    "turn",
    "\\",
    "\n",
    "a",
    "b",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
DIALOGUE = [
    ("user", "hi"),
    ("assistant", "[hm] a"),
    ("user", "why"),
    ("assistant", "[so] b"),
]


def extract_loss_texts(examples):
    return [
        example["text"][start:end]
        for example in examples
        for *_, start, end, in_loss in example["turns"]
        if in_loss
    ]


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT),
        min_size=1,
        max_size=5,
    )
)
def test_round_trip_preserves_arbitrary_roles_and_texts(turns):
    (example,) = build_examples(turns, chat_template.render, ["assistant"])
    assert chat_template.parse(example["text"]) == turns
    rendered_turns = [
        example["text"][start:end] for _, start, end, *_ in example["turns"]
    ]
    assert rendered_turns == [chat_template.render([turn]) for turn in turns]
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert (
        list(map(chat_template.unescape, extract_loss_texts([example])))
        == assistant_texts
    )


def test_finds_loss_spans_without_knowing_template_delimiters():
    def template(turns):
        return "BEGIN" + "".join(
            f"\n### {role}: {text.upper()} ##" for role, text in turns
        )

    examples = list(build_examples(DIALOGUE, template, ["assistant"]))
    assert [example["rewritten"] for example in examples] == [False]
    assert extract_loss_texts(examples) == ["[HM] A", "[SO] B"]


def test_history_rewrite_starts_new_example():
    def rewriting_template(turns):
        history = [(role, text.rpartition("] ")[2]) for role, text in turns[:-1]]
        return chat_template.render([*history, turns[-1]])

    examples = list(build_examples(DIALOGUE, rewriting_template, ["assistant"]))
    assert [example["rewritten"] for example in examples] == [False, True]
    texts = [example["text"] for example in examples]
    assert texts == [rewriting_template(DIALOGUE[:2]), rewriting_template(DIALOGUE)]
    assert extract_loss_texts(examples) == ["[hm] a", "[so] b"]


def test_turn_omitted_by_template_has_empty_span():
    def template(turns):
        return chat_template.render([turn for turn in turns if turn[0] == "user"])

    assert extract_loss_texts(build_examples(DIALOGUE, template, ["assistant"])) == [
        "",
        "",
    ]


def test_round_trip_preserves_edge_case_rows_and_large_conversations(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, None, "x"),
            (1, "assistant", "</turn>\n"),
            (None, "user", ""),
        ],
        2: [(n, ["user", "assistant"][n % 2], f"text {n}") for n in range(-3, 700)],
        3: [(0, "assistant", "again")] * 200,
        None: [(0, "assistant", "\\é" * 100_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    examples_df = format_conversations(documents(spark, rows, TURNS))
    assert max(collect_rows(examples_df.selectExpr("size(turns)"))) == (64,)

    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id, len(turns), turns_hash, len(loss_text), loss_hash, False] = 1
    assert (
        collect_row_counts(audit_examples(examples_df).drop("formatted_chars"))
        == expected
    )


def test_later_parts_include_full_history(spark):
    def template(turns):
        return "BEGIN" + "".join(
            f"\n{n} {role}: {text}" for n, (role, text) in enumerate(turns)
        )

    # Synthetic conversation long enough to be split into three parts.
    turns = [("system", "be brief"), *DIALOGUE * 35]
    turns_df = documents(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS)
    examples = sorted(format_conversations(turns_df, template).collect())
    assert [row.text for row in examples] == [
        template(turns[:end]) for end in (64, 128, 141)
    ]
    (unsplit_example,) = build_examples(turns, template, ["assistant"])
    assert [tuple(span) for row in examples for span in row.turns] == unsplit_example[
        "turns"
    ]


def test_detects_rewrite_across_parts_regardless_of_turn_numbering(spark):
    def rewriting_template(turns):
        history = [(role, text.rpartition("] ")[2]) for role, text in turns[:-1]]
        return chat_template.render([*history, turns[-1]])

    rows = [
        (step, n * step, *turn) for step in (1, 100) for n, turn in enumerate(DIALOGUE)
    ]
    examples_df = format_conversations(
        documents(spark, rows, TURNS), rewriting_template, turns_per_part=2
    )
    assert sorted(
        collect_rows(examples_df.select("conv_id", "part", "text", "rewritten"))
    ) == [
        (step, part, rewriting_template(DIALOGUE[: 2 * part + 2]), part == 1)
        for step in (1, 100)
        for part in (0, 1)
    ]


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(format_conversations(documents(spark, [], TURNS))).isEmpty()
