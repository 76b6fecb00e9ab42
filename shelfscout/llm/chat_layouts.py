"""Normalize chat records with mixed JSON layouts to canonical turns using schema fingerprints.

A record's fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched
once against the declarative layouts, and its records are then parsed with the selected layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.columns import let, utf8_bytes
from shelfscout.llm.staging import stage


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _get_nested_field(value: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), value)


def _extract_variant_text(value: Column, path: str) -> Column:
    """Extract text from a variant holding either a scalar or an array of content parts."""
    parts = value.try_cast("array<variant>")
    texts = F.transform(
        parts, lambda part: F.try_variant_get(part, f"$.{path}", "string")
    )
    return F.coalesce(F.array_join(texts, ""), value.cast("string"))


@dataclass(frozen=True)
class FieldTurn:
    """Maps the text at ``path``, plus any text at ``appended``, to one turn with a fixed role."""

    role: str
    path: str
    appended: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        """The field paths a record must contain to match this layout."""
        return [] if self.optional else [self.path]

    @property
    def paths(self) -> list[str]:
        """The field paths to read."""
        return [self.path, self.appended] if self.appended else [self.path]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the field is optional and missing."""
        text = _get_nested_field(record, self.path)
        extra_texts = (
            [F.nullif(_get_nested_field(record, self.appended), F.lit(""))]
            if self.appended
            else []
        )
        turn = _build_turn(F.lit(self.role), F.concat_ws("\n\n", text, *extra_texts))
        return F.filter(
            F.array(turn), lambda _: text.isNotNull() | F.lit(not self.optional)
        )


@dataclass(frozen=True)
class ListTurns:
    """Maps each element of the array at ``path`` to a turn, renaming roles with ``roles``.

    If ``part`` is set, the content may be a scalar or an array of parts with text at that path.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part: str | None = None

    @property
    def paths(self) -> list[str]:
        """The field paths to read, all of which are required to match this layout."""
        part_paths = [f"{self.text}[].{self.part}"] if self.part else []
        return [
            f"{self.path}[].{subpath}"
            for subpath in (self.role, self.text, *part_paths)
        ]

    required_paths = paths

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""
        role_map = F.create_map(
            *(F.lit(name) for pair in self.roles.items() for name in pair)
        )

        def to_turn(message: Column) -> Column:
            role = _get_nested_field(message, self.role)
            content = _get_nested_field(message, self.text.replace("[]", ""))
            text = (
                _extract_variant_text(content, self.part)
                if self.part
                else F.concat_ws("", content)
            )
            return _build_turn(
                F.coalesce(role_map[role], role) if self.roles else role, text
            )

        return F.transform(_get_nested_field(record, self.path), to_turn)


Layout = Sequence[FieldTurn | ListTurns]

_SYSTEM = FieldTurn("system", "system", optional=True)

LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, ListTurns("messages", "role", "content")),
    "message_parts": (_SYSTEM, ListTurns("messages", "role", "content[].text")),
    "mixed_messages": (_SYSTEM, ListTurns("messages", "role", "content", part="text")),
    "speakers": (
        _SYSTEM,
        ListTurns(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "thread": (ListTurns("thread.posts", "author.role", "body.text"),),
    "instruction": (
        _SYSTEM,
        FieldTurn("user", "instruction", appended="input"),
        FieldTurn("assistant", "output"),
    ),
    "prompt": (
        _SYSTEM,
        FieldTurn("user", "prompt"),
        FieldTurn("assistant", "completion"),
    ),
    "question": (
        _SYSTEM,
        FieldTurn("user", "question"),
        FieldTurn("assistant", "answer"),
    ),
}


def with_canonical_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from the JSON in ``body``.

    Existing columns with these names are replaced. ``turns`` is an array of (role, text), with null
    fields replaced by empty strings. If several layouts match, the one that reads the most paths
    from the record is selected, with ties broken by declaration order. Fields outside that layout
    are ignored. A null, empty, malformed or unrecognized body gets a null layout and null turns.
    Duplicate rows are preserved.
    """
    df = records.select(
        _field_paths(utf8_bytes("body")).alias("paths"), F.struct("*").alias("row")
    )
    df = df.withColumn("fingerprint", F.sha2(F.to_json("paths"), 256))
    schemas = df.select("fingerprint", "paths").distinct()
    layout_lookup = stage(
        schemas.select("fingerprint", _detect_layout(layouts).alias("layout"))
    )
    turns = F.coalesce(
        *(
            F.when(F.col("layout") == name, _parse_layout(F.col("row.body"), layout))
            for name, layout in layouts.items()
        )
    )
    added_cols = ("fingerprint", "layout", "turns")
    return df.join(layout_lookup.join_side, "fingerprint", "left").select(
        *(
            F.col("row")[name].alias(name)
            for name in records.columns
            if name.lower() not in added_cols
        ),
        "fingerprint",
        "layout",
        turns.alias("turns"),
    )


def _field_paths(body: Column) -> Column:
    """Return the sorted, distinct leaf paths of a JSON document, with ``[]`` marking arrays."""

    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                is_simple_key = name.isascii() and name.replace("-", "_").isidentifier()
                yield from iter_leaf_paths(
                    child, f"{path}.{name if is_simple_key else json.dumps(name)}"
                )
        elif isinstance(value, list):
            for element in value:
                yield from iter_leaf_paths(element, f"{path}[]")
        else:
            yield path.removeprefix(".")

    def extract_paths(raw_json: bytes) -> list[str]:
        try:
            return sorted(set(iter_leaf_paths(json.loads(raw_json), "")))
        except (ValueError, RecursionError):
            return []

    @F.arrow_udf("array<string>")
    def field_paths(bodies: pa.Array) -> pa.Array:
        return pa.array(map(extract_paths, bodies.to_pylist()), pa.list_(pa.string()))

    return field_paths(body)


def _detect_layout(layouts: Mapping[str, Layout]) -> Column:
    def count_present(paths: list[str]) -> Column:
        return sum(
            (F.array_contains("paths", path).cast("int") for path in paths), F.lit(0)
        )

    def score_layout(index: int, name: str, layout: Layout) -> Column:
        required = [path for spec in layout for path in spec.required_paths]
        num_matched = count_present([path for spec in layout for path in spec.paths])
        score = F.struct(
            num_matched.alias("read"),
            F.lit(-index).alias("rank"),
            F.lit(name).alias("name"),
        )
        return F.when(count_present(required) == len(required), score)

    scores = (
        score_layout(index, *entry) for index, entry in enumerate(layouts.items())
    )
    return F.array_max(F.array(*scores))["name"]


def _parse_layout(body: Column, layout: Layout) -> Column:
    """Parse only the layout's fields and concatenate the turns from each of its specs."""
    paths = [
        path.replace("[]", ".[]").split(".") for spec in layout for path in spec.paths
    ]
    return let(
        F.from_json(body, _schema_from_paths(paths)),
        lambda record: F.concat(*(spec.turns(record) for spec in layout)),
    )


def _schema_from_paths(paths: list[list[str]]) -> str:
    """Build a DDL schema with string leaves. A field that is both leaf and parent is a variant."""
    children: dict[str, list[list[str]]] = {}
    for first, *rest in filter(None, paths):
        children.setdefault(first, []).append(rest)
    if children and [] in paths:
        return "variant"
    if "[]" in children:
        return f"array<{_schema_from_paths(children['[]'])}>"
    fields = ", ".join(
        f"`{name}`: {_schema_from_paths(rest)}" for name, rest in children.items()
    )
    return f"struct<{fields}>" if children else "string"
