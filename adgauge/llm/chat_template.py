"""Render canonical turns as training text with a loss mask, and parse them back, using only Spark SQL.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. The first
character of any control string inside a role or text is escaped as a numeric character reference, so
message content cannot end its turn or impersonate another role.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
# Special-token prefixes of this and other common templates. "&#" comes first to avoid double escaping.
CONTROL_STRINGS = (
    "&#",
    "<|",
    "<s>",
    "</s>",
    "<unk>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
)
ROLE_CONTROL_STRINGS = (*CONTROL_STRINGS, "\n")


def format_chats(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` with ``segments`` (``text``, ``loss``) and their concatenation, ``formatted``.

    The segments define the loss mask: ``loss`` is true only for assistant text. Tokenizing each segment
    separately ensures that no token crosses a mask boundary. An empty ``turns`` array produces an empty
    string, and a null one produces null; a null role or text is treated as empty. Rows are processed
    independently and never truncated. Other columns pass through, but existing ``segments`` and
    ``formatted`` columns are overwritten.
    """

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(TURN_START), escape(turn["role"], ROLE_CONTROL_STRINGS), lit("\n")
        )
        body = build_segment(escape(turn["text"]), turn["role"].eqNullSafe(LOSS_ROLE))
        return array(
            build_segment(header, lit(False)),
            body,
            build_segment(lit(TURN_END), lit(False)),
        )

    rendered = chats.withColumn("segments", flatten(transform("turns", render_turn)))
    return rendered.withColumn("formatted", array_join("segments.text", "")).drop(
        "turns"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        lines = split(substr(rendered_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            unescape(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the unescaped text of all segments with ``loss`` set, without a separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column, control_strings: tuple[str, ...] = CONTROL_STRINGS) -> Column:
    """Escape the control strings in ``text`` so that ``unescape`` can restore them. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    for control in control_strings:
        text = replace(
            text, lit(control), lit(_to_character_reference(control[0]) + control[1:])
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    for character in reversed(
        dict.fromkeys(control[0] for control in ROLE_CONTROL_STRINGS)
    ):
        text = replace(text, lit(_to_character_reference(character)), lit(character))
    return text


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"
