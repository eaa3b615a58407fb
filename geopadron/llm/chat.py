"""Format conversations as training text with a loss mask, using only DataFrame operations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.llm.chat_layouts import LAYOUTS, Layout, parse_turns
from geopadron.llm.frames import evaluate_once


@dataclass(frozen=True)
class Template:
    r"""Chat template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    Roles and texts are reversibly escaped to prevent injection of turn markers or ``reserved`` control strings:
    backslashes are doubled, and one is inserted after each control string's first character (``</s>`` to ``<\/s>``).
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self.start, self.separator, self.end
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if has_prefix_conflict or any(
            marker[0] in other[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "markers must not start with one another, nor hold a marker's first character inside"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        control_pattern = "|".join(
            map(re.escape, (self.start, self.separator, self.end, *self.reserved))
        )
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turns: Column) -> Column:
        """Render turns as consecutive (text, loss) segments, where loss is true for the text of ``trained_roles``."""

        def render_turn(turn: Column) -> Column:
            role, text = (
                F.coalesce(turn[name], F.lit("")) for name in ("role", "text")
            )
            turn_segments = (
                (
                    F.concat(
                        F.lit(self.start), self.escape(role), F.lit(self.separator)
                    ),
                    F.lit(False),
                ),
                (self.escape(text), role.isin(list(self.trained_roles))),
                (F.lit(self.end), F.lit(False)),
            )
            return F.array(
                *(
                    F.struct(segment.alias("text"), loss.alias("loss"))
                    for segment, loss in turn_segments
                )
            )

        return F.flatten(F.transform(turns, render_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into (role, text) turns."""

        def parse_turn(parts: Column) -> Column:
            return F.struct(
                self.unescape(F.get(parts, 1)).alias("role"),
                self.unescape(F.get(parts, 2)).alias("text"),
            )

        delimiter_pattern = f"{re.escape(self.start)}|{re.escape(self.separator)}"
        rendered_turns = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.transform(
            rendered_turns,
            lambda turn: evaluate_once(F.split(turn, delimiter_pattern), parse_turn),
        )


def render_turns(
    chats: DataFrame, template: Template = Template(), turns_col: str = "turns"
) -> DataFrame:
    """Add or replace ``formatted`` and its loss mask ``segments``; both are null when ``turns_col`` is null."""
    with_segments = chats.withColumn("segments", template.segments(F.col(turns_col)))
    return with_segments.withColumn("formatted", F.array_join("segments.text", ""))


def format_chats(
    records: DataFrame,
    record_col: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    template: Template = Template(),
) -> DataFrame:
    """Apply ``parse_turns`` and then ``render_turns``, producing one output row per input row with no shuffle."""
    return render_turns(parse_turns(records, record_col, layouts), template)


def audit_chats(
    chats: DataFrame, template: Template = Template(), id_col: str = "conv_id"
) -> DataFrame:
    """Compute checksums from ``formatted`` and ``segments`` alone, to verify that formatting is lossless.

    turns_sha256 covers each turn's role and text, each followed by a newline. loss_chars and loss_sha256 cover the
    unescaped text included in the loss.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = chats.select(
        F.col(id_col).alias("id"),
        template.parse(F.col("formatted")).alias("turns"),
        template.unescape(F.array_join(loss_texts, "")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        F.col("id").alias(id_col),
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
