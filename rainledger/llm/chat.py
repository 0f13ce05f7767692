"""Format conversations for training and compute each turn's span for any chat template.

The template is an opaque function from a list of (role, text) to a string. Each prefix of the
conversation is rendered and compared with the previous one to locate the new turn. Rendering that
turn with two different placeholder texts separates its content from the template markup.

A template rewrites history if a rendering does not start with the previous rendering. This
invalidates earlier spans, so the current example is emitted and the new rendering starts another
in which only the later turns have spans. In both cases every turn gets exactly one span.
"""

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    row_number,
    sequence,
)

from rainledger.llm import batches, chat_template
from rainledger.llm.chat_template import Turn
from rainledger.llm.rows import text_or_empty

Template = Callable[[Sequence[Turn]], str]

_SPAN_SCHEMA = (
    "role string, start int, end int, text_start int, text_end int, in_loss boolean"
)
_EXAMPLE_SCHEMA = f"part long, example int, text string, turns array<struct<{_SPAN_SCHEMA}>>, rewritten boolean"
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Conversations are split into parts of ``turns_per_part`` turns to distribute very long ones
    across tasks. A part's text includes all earlier turns as context, with no span or loss.
    Every prefix is rendered in full, so the cost is quadratic in the number of turns.

    Returns the sort keys ``conv_id``, ``part`` and ``example``; ``text``; ``turns``, each with its
    full span and text span in code points and whether the text counts towards the loss; and
    ``rewritten``, true if the example starts with a history rewrite.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """

    def format_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
            turns = [(row["role"], row["text"]) for row in group]
            examples = build_examples(
                turns, template, loss_roles, part * turns_per_part
            )
            for index, example in enumerate(examples):
                yield {"conv_id": conv_id, "part": part, "example": index, **example}

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        conversations.select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id")
        .select(
            *("conv_id", "role", "text"),
            (row_number().over(turn_window) - 1).alias("rank"),
            floor((count("*").over(full_window) - 1) / turns_per_part).alias(
                "last_part"
            ),
        )
    )
    # Replicate each turn to its own and all later parts. Single-part conversations need no reshuffle.
    part_ids = sequence(floor(col("rank") / turns_per_part), "last_part")
    exploded = ranked.withColumn("part", explode(part_ids))
    multi_part = exploded.where("last_part > 0").repartition("conv_id", "part")
    all_parts = exploded.where("last_part = 0").union(multi_part)
    ordered = all_parts.sortWithinPartitions("conv_id", "part", "rank").drop(
        "rank", "last_part"
    )
    return batches.map_rows(
        ordered, format_parts, f"{_id_column_ddl(conversations)}, {_EXAMPLE_SCHEMA}"
    )


def build_examples(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Collection[str],
    start_turn: int = 0,
) -> Iterator[dict]:
    """Yield one training example for the turns, or more if the template rewrites history.

    Turns before index ``start_turn`` are context only and get no span.
    """
    example = {
        "text": template(turns[:start_turn]) if start_turn else "",
        "turns": [],
        "rewritten": False,
    }
    for index, (role, text) in enumerate(turns[start_turn:], start_turn):
        rendered, *probes = (
            template([*turns[:index], (role, content)]) for content in (text, "a", "b")
        )
        text_start = _common_prefix_length(*probes)
        suffix_length = len(probes[0]) - text_start - 1
        if suffix_length < 0:
            # The template omits this turn's text.
            text_start, suffix_length = len(rendered), 0
        start = min(_common_prefix_length(example["text"], rendered), text_start)
        if not rendered.startswith(example["text"]):
            if example["turns"]:
                yield example
            example = {"turns": [], "rewritten": True}
        example["text"] = rendered
        text_end = max(len(rendered) - suffix_length, text_start)
        span = role, start, len(rendered), text_start, text_end, role in loss_roles
        example["turns"].append(span)
    yield example


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests for examples built with the default template.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text included in the loss. SHA-256 must
    be computed sequentially, so a conversation's examples are hashed in order as one stream.
    Turns repeated only as context are not counted again.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals, rewritten = Counter(), False
            for example in group:
                text, spans = example["text"], example["turns"]
                turns, new_chars = (
                    chat_template.parse(text)[-len(spans) :],
                    len(text) - spans[0]["start"],
                )
                loss_spans = (span for span in spans if span["in_loss"])
                loss_segments = (
                    text[span["text_start"] : span["text_end"]] for span in loss_spans
                )
                loss_text = "".join(map(chat_template.unescape, loss_segments))
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                totals.update(
                    n_turns=len(turns),
                    loss_chars=len(loss_text),
                    formatted_chars=new_chars,
                )
                rewritten |= example["rewritten"]
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {
                "conv_id": conv_id,
                **totals,
                **digests,
                "rewrites_history": rewritten,
            }

    ordered = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "example"
    )
    return batches.map_rows(
        ordered, compute_digests, f"{_id_column_ddl(examples)}, {_DIGEST_SCHEMA}"
    )


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
