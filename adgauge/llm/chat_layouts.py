"""Convert chat records with mixed JSON layouts to canonical turns, using only Spark SQL.

A record's fingerprint is the hash of its field paths, such as ``.messages[].role``. A corpus has few
distinct fingerprints, so each is matched to a layout once. A layout only declares the paths of the
roles and texts, so supporting a new dataset takes a new ``ChatLayout`` and no parsing code.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnull,
    lit,
    map_entries,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from adgauge.operators.skew import broadcast_if_small
from adgauge.sources.files import materialize

# Paths are truncated at this nesting depth, which is enough for ``.messages[].content[].text``.
MAX_DEPTH = 5
PARAGRAPH_SEPARATOR = "\n\n"


class TurnField(NamedTuple):
    """One turn with a fixed ``role``. An ``optional`` turn is omitted if all its text fields are missing or null."""

    role: str
    text: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array, or an empty array if it is omitted."""
        paragraphs = _extract_strings(record, self.text)
        return when(lit(self.optional) & (size(paragraphs) == 0), array()).otherwise(
            array(_build_turn(lit(self.role), paragraphs))
        )


class MessageList(NamedTuple):
    """A turn for each element of ``items``. ``role`` and ``text`` are paths relative to the element."""

    items: str
    role: str
    text: tuple[str, ...]
    role_names: Mapping[str, str] = {}

    def turns(self, record: Column) -> Column:
        """Return one turn per message, preserving order."""

        def to_turn(message: Column) -> Column:
            raw_role = try_variant_get(message, f"${self.role}", "string")
            role_cases = (
                when(raw_role == source, canonical)
                for source, canonical in self.role_names.items()
            )
            return _build_turn(
                coalesce(*role_cases, raw_role, lit("")),
                _extract_strings(message, self.text),
            )

        return transform(_extract_values(record, self.items), to_turn)


class ChatLayout(NamedTuple):
    """A layout matching records that have all ``required`` paths. Its ``parts`` produce the turns, in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[TurnField | MessageList, ...]


SYSTEM_FIELD = TurnField("system", (".system",), optional=True)
# Common layouts of published chat datasets. The first match is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        (".messages[].role",),
        (
            SYSTEM_FIELD,
            MessageList(".messages[]", ".role", (".content", ".content[].text")),
        ),
    ),
    ChatLayout(
        "speakers",
        (".conversations[].from",),
        (
            SYSTEM_FIELD,
            MessageList(
                ".conversations[]",
                ".from",
                (".value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        (".instruction", ".output"),
        (
            SYSTEM_FIELD,
            TurnField("user", (".instruction", ".input")),
            TurnField("assistant", (".output",)),
        ),
    ),
    ChatLayout(
        "prompt",
        (".prompt", ".completion"),
        (
            SYSTEM_FIELD,
            TurnField("user", (".prompt",)),
            TurnField("assistant", (".completion",)),
        ),
    ),
)


def build_layout_catalogue(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` of the JSON column ``record`` with its ``paths``, ``n_records`` and ``layout``."""
    paths = records.select(_leaf_paths(try_parse_json("record")).alias("paths"))
    layout_cases = (
        when(size(array_except(lit(list(layout.required)), "paths")) == 0, layout.name)
        for layout in layouts
    )
    counts = paths.groupBy("paths").agg(count("*").alias("n_records"))
    return counts.select(
        _fingerprint(col("paths")),
        "paths",
        "n_records",
        coalesce(*layout_cases).alias("layout"),
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Convert each row (``conv_id``, JSON ``record``) to ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. Multiple text fields in
    one turn are joined as paragraphs. Null, malformed and unrecognized records are kept, with a null
    layout and null turns. Duplicate rows and null ids are converted like any other, empty input returns
    no rows, and other columns and unknown fields are ignored.
    """
    catalogue = materialize(
        build_layout_catalogue(records, layouts).select("fingerprint", "layout"),
        "layouts",
    )
    parsed = records.select("conv_id", try_parse_json("record").alias("record"))
    record = col("record")
    turn_cases = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(record) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        parsed.select("*", _fingerprint(_leaf_paths(record)))
        .join(broadcast_if_small(catalogue), "fingerprint", "left")
        .select(
            "conv_id", "fingerprint", "layout", coalesce(*turn_cases).alias("turns")
        )
    )


def collect_turns(turn_rows: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Aggregate a table with one row per turn (``conv_id``, ``turn``, ``role``, ``text``) into canonical ``turns``.

    Returns one row per conversation, or one per ``part`` of ``turns_per_part`` turn numbers. Use the latter
    for logs of unbounded length. Rows are not deduplicated. Ties on turn number are broken by role and
    text, and null turn numbers sort last. A null role or text becomes an empty string, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored.
    """
    message = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    sorted_turns = sort_array(
        collect_list(
            struct(isnull("turn").alias("last"), "turn", message.alias("said"))
        )
    )
    part_columns = (
        [floor(col("turn") / turns_per_part).alias("part")] if turns_per_part else []
    )
    return turn_rows.groupBy("conv_id", *part_columns).agg(
        sorted_turns["said"].alias("turns")
    )


def _leaf_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant by flattening its objects and arrays level by level."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        items = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda field: build_node(
                    concat(path, lit("."), field["key"]), field["value"]
                ),
            ),
            transform(items, lambda item: build_node(concat(path, lit("[]")), item)),
            array(parent),
        )

    nodes = array(build_node(lit(""), record))
    for _ in range(MAX_DEPTH):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_distinct(nodes["path"]))


def _fingerprint(paths: Column) -> Column:
    return sha2(to_json(paths), 256).alias("fingerprint")


def _extract_values(variant: Column, path: str) -> Column:
    """Return all variants at ``path``, where ``[]`` matches every array element."""
    head, wildcard, rest = path.partition("[]")
    if not wildcard:
        return array(try_variant_get(variant, f"${head}", "variant"))
    items = coalesce(try_variant_get(variant, f"${head}", "array<variant>"), array())
    return (
        flatten(transform(items, lambda item: _extract_values(item, rest)))
        if rest
        else items
    )


def _extract_strings(variant: Column, paths: Sequence[str]) -> Column:
    """Return the non-null scalar values at ``paths``, cast to strings."""

    def is_scalar(value: Column) -> Column:
        return ~schema_of_variant(value).rlike("^(OBJECT|ARRAY|VOID)")

    scalars = F.filter(
        concat(*(_extract_values(variant, path) for path in paths)), is_scalar
    )
    return transform(scalars, lambda value: value.cast("string"))


def _build_turn(role: Column, paragraphs: Column) -> Column:
    return struct(
        role.alias("role"),
        array_join(array_remove(paragraphs, ""), PARAGRAPH_SEPARATOR).alias("text"),
    )
