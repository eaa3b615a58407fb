"""Normalize chat records of different layouts into canonical turns, using only DataFrame operations.

A record's *fingerprint* is a hash of its nested field paths, excluding those that no layout references. Each
declared layout lists the sets of paths that it accepts, so a single lookup selects the mapping for a record
regardless of field order or extra fields, and one table can mix all layouts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import evaluate_once, with_fields
from geopadron.scaling.lineage import materialize_with_metrics
from geopadron.scaling.windows import with_window_columns

# Maps speaker names used in shared chat logs to canonical roles.
SPEAKERS = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Maximum string length, in characters, that Spark's JSON parser accepts.
MAX_JSON_STRING = 20_000_000


@dataclass(frozen=True)
class TurnField:
    """Maps the field at ``path`` to one turn, appending any text at ``addition`` after a blank line.

    An optional turn is omitted if its text is empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that this part accepts."""
        return [
            {self.path},
            {self.path, self.addition or self.path},
            *([set()] if self.optional else []),
        ]

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a parsed record."""
        texts = (
            F.nullif(_text_at(record, path), F.lit(""))
            for path in (self.path, self.addition)
            if path
        )
        turn_array = F.array(
            _turn_struct(F.lit(self.role), F.concat_ws("\n\n", *texts))
        )
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessagesField:
    """Maps each message in the array at ``path`` to a turn. Its text is a string or an array of parts with "text"."""

    path: str
    role: str
    text: str
    speakers: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that this part accepts."""
        role = f"{self.path}[].{self.role}"
        text = f"{self.path}[].{self.text}"
        return [
            {role},
            {role, text},
            {role, f"{text}[].text"},
            {role, text, f"{text}[].text"},
        ]

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a parsed record."""

        def parse_message(message: Column) -> Column:
            speaker = _text_at(message, self.role)
            role = F.coalesce(
                *(
                    F.when(speaker == name, role)
                    for name, role in self.speakers.items()
                ),
                speaker,
            )
            parts = F.transform(
                _list_at(message, self.text), lambda part: _text_at(part, "text")
            )
            return _turn_struct(
                role, F.coalesce(F.array_join(parts, ""), _text_at(message, self.text))
            )

        return F.transform(_list_at(record, self.path), parse_message)


@dataclass(frozen=True)
class Layout:
    """A record format: the ordered parts that produce its turns, and paths from other layouts that it ignores."""

    name: str
    parts: Sequence[TurnField | MessagesField]
    ignored: Sequence[str] = ()

    def shapes(self) -> set[frozenset[str]]:
        """Return every set of field paths that matches this layout."""
        choices = [
            *(part.shapes() for part in self.parts),
            *([{path}, set()] for path in self.ignored),
        ]
        return {frozenset(chain(*combination)) for combination in product(*choices)}


_SYSTEM = TurnField("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM, MessagesField("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "speakers", [_SYSTEM, MessagesField("conversations", "from", "value", SPEAKERS)]
    ),
    Layout("contents", [_SYSTEM, MessagesField("contents", "role", "parts", SPEAKERS)]),
    Layout(
        "instruction",
        [
            _SYSTEM,
            TurnField("user", "instruction", "input"),
            TurnField("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM,
            TurnField("user", "instruction", "context"),
            TurnField("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM, TurnField("user", "prompt"), TurnField("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, TurnField("user", "prompt"), TurnField("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM,
            TurnField("user", "question", "context"),
            TurnField("assistant", "answer"),
        ],
    ),
)


def parse_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add or replace the fingerprint, layout and turns (role, text) columns for JSON, variant or struct records.

    A null role or text becomes an empty string. Records that are null, are invalid JSON or match no layout are
    kept with null layout and turns; count them by ``field_paths`` to find layouts that still need to be declared.
    JSON text that may have failed to parse only because of its size fails the job instead. Variants and structs
    support texts beyond ``MAX_JSON_STRING``, up to Spark's 128 MB variant limit. Empty input gives empty output.
    """
    layout_by_shape = {}
    for layout in layouts:
        for shape in layout.shapes():
            if layout_by_shape.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_by_shape[shape]} and {layout.name} both accept {sorted(shape)}"
                )
    known_paths = sorted(set(chain(*layout_by_shape)))
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    entries = (
        (F.xxhash64(F.lit(sorted(shape))), F.lit(name))
        for shape, name in layout_by_shape.items()
    )
    layout_by_fingerprint = F.create_map(*chain(*entries))

    def normalize_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            name = F.try_element_at(layout_by_fingerprint, fingerprint)
            turns = (
                F.when(
                    name == candidate.name,
                    F.concat(*(part.turns(record) for part in candidate.parts)),
                )
                for candidate in layouts
            )
            return F.struct(
                fingerprint.alias("fingerprint"),
                name.alias("layout"),
                F.coalesce(*turns).alias("turns"),
            )

        return evaluate_once(
            F.xxhash64(
                F.array_intersect(
                    F.lit(known_paths), field_paths(record, depth, is_typed)
                )
            ),
            apply_layout,
        )

    raw = F.col(record_col)
    dtype = records.select(record_col).dtypes[0][1]
    is_typed = dtype not in ("variant", "string", "void")
    parsed = (
        F.to_variant_object(raw)
        if is_typed
        else raw if dtype == "variant" else _parse_json(raw)
    )
    return with_fields(records, evaluate_once(parsed, normalize_record))


def field_paths(record: Column, depth: int, skip_nulls: bool = False) -> Column:
    """Return the distinct leaf paths of a variant, such as ``messages[].role``, up to ``depth`` levels deep.

    Set ``skip_nulls`` for records converted from structs, which carry the fields of every layout in their table.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        entries = F.map_entries(value.try_cast("map<string, variant>"))
        return F.coalesce(
            F.transform(
                entries,
                lambda entry: make_node(
                    F.concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                value.try_cast("array<variant>"),
                lambda item: make_node(F.concat(path, F.lit("[]")), item),
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit(None), record)).cast(
        "array<struct<path: string, value: variant>>"
    )
    leaves = F.aggregate(
        F.lit([0] * depth),
        root,
        lambda nodes, _: F.flatten(F.transform(nodes, expand_node)),
    )
    if skip_nulls:
        leaves = F.filter(
            leaves,
            lambda leaf: leaf["value"].isNotNull() & ~F.is_variant_null(leaf["value"]),
        )
    return F.array_distinct(F.array_compact(leaves["path"]))


def collect_turns(
    df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into (id, turns). Each conversation is one example and must fit in a single row.

    Null roles and texts become empty strings, unnumbered turns sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null id belong to no conversation and are dropped. For logs that may be
    heavily skewed by id, use ``split_conversations``.
    """
    entries_df = _build_turn_entries(df, id_col, order_col, role_col, text_col)
    return (
        entries_df.groupBy("id")
        .agg(F.expr("sort_array(collect_list(entry)).turn"))
        .toDF(id_col, "turns")
    )


def split_conversations(
    df: DataFrame,
    max_turns: int,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, part, turns): the turns of ``collect_turns`` in consecutive, zero-indexed parts of ``max_turns``.

    Conversations may be of any length. No single task sorts or holds all of a long one, and no turns are dropped.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    counts_df = (
        _build_turn_entries(df, id_col, order_col, role_col, text_col)
        .groupBy("id", "entry")
        .count()
    )
    offsets_df = with_window_columns(
        materialize_with_metrics(counts_df),
        ["id"],
        ["entry"],
        running={"stop": "count"},
    )
    # Duplicates of a turn occupy a contiguous range of positions, which may span several parts.
    part_expr = f"explode(sequence((stop - count) DIV {max_turns}, (stop - 1) DIV {max_turns})) AS part"
    copies_expr = f"int(least(stop, (part + 1) * {max_turns}) - greatest(stop - count, part * {max_turns}))"
    runs = F.expr(
        f"sort_array(collect_list(struct(stop, entry.turn, {copies_expr} AS copies)))"
    )
    turns = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["turn"], run["copies"]))
    )
    return (
        offsets_df.selectExpr("*", part_expr)
        .groupBy("id", "part")
        .agg(turns)
        .toDF(id_col, "part", "turns")
    )


def _build_turn_entries(
    df: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str
) -> DataFrame:
    """Return (id, entry) for rows with a non-null id. A conversation's entry structs sort in turn order."""
    order = F.col(order_col)
    turn = _turn_struct(F.col(role_col).cast("string"), F.col(text_col).cast("string"))
    entry = F.struct(
        order.isNull().alias("unnumbered"), order.alias("number"), turn.alias("turn")
    )
    return df.select(F.col(id_col).alias("id"), entry.alias("entry")).filter(
        "id IS NOT NULL"
    )


def _parse_json(text: Column) -> Column:
    parse_error = F.raise_error(
        "a record is not JSON, or too long for the parser; pass it as a struct or variant"
    )
    return F.coalesce(
        F.try_parse_json(text), F.when(F.length(text) > MAX_JSON_STRING, parse_error)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
