"""Detect the layout of a chat record from a fingerprint of its nested field paths.

A ``Layout`` declares which fields hold a record's turns. The hash of a record's field paths selects
the layout, which converts the record into canonical turns: ``array<struct<role, text>>``.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.llm.expressions import evaluate_once, null_to_empty
from wardhouse.llm.frames import expand_struct


def _extract_text(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role``: the ``text`` and ``addition`` fields, joined by a blank line.

    The addition may be missing. An ``optional`` turn is omitted if its field is missing or empty.
    """

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def path_sets(self) -> list[set[str]]:
        """Return every valid set of field paths for this part of a record."""
        with_addition = [{self.text, self.addition}] if self.addition else []
        return [{self.text}, *with_addition, *([set()] if self.optional else [])]

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from this part of the record."""
        paths = [self.text, self.addition] if self.addition else [self.text]
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_extract_text(record, path), F.lit("")) for path in paths),
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns with a role field, read from the ``within`` array or, if unset, the record itself."""

    role: str
    text: str
    within: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[set[str]]:
        """Return every valid set of field paths for this part of a record."""
        prefix = f"{self.within}[]." if self.within else ""
        return [{prefix + self.role, prefix + self.text}]

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from this part of the record."""
        if self.within is None:
            return F.array(self._turn_of(record))
        messages = F.try_variant_get(record, f"$.{self.within}", "array<variant>")
        return F.transform(messages, lambda message: self._turn_of(message))

    def _turn_of(self, message: Column) -> Column:
        role = _extract_text(message, self.role)
        mapped_roles = (
            F.when(role == alias, name) for alias, name in self.role_names.items()
        )
        return _build_turn(
            F.coalesce(*mapped_roles, role), _extract_text(message, self.text)
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by the ordered parts that produce its turns."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]

    def path_sets(self) -> Iterator[set[str]]:
        """Yield every valid set of field paths for a record with this layout."""
        for combination in product(*(part.path_sets() for part in self.parts)):
            yield set().union(*combination)

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a record with this layout."""
        return F.concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout(
        "prompt_completion",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion"),
        ],
    ),
    Layout(
        "prompt_response",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question"),
            FixedRoleTurn("assistant", "answer"),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", addition="input"),
            FixedRoleTurn("assistant", "output"),
        ],
    ),
    Layout(
        "messages", [_SYSTEM_TURN, MessageTurns("role", "content", within="messages")]
    ),
    Layout(
        "speakers",
        [_SYSTEM_TURN, MessageTurns("from", "value", "conversations", _ROLE_ALIASES)],
    ),
    Layout("single_message", [MessageTurns("role", "content")]),
    Layout("single_turn", [MessageTurns("role", "text")]),
)


def extract_canonical_turns(
    records: DataFrame, record: ColumnOrName, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``field_paths``, their ``fingerprint``, its ``layout`` and its ``turns``.

    ``record`` is a JSON string, a variant or a struct, and its layout may vary by row. The
    fingerprint only includes paths used by a layout, so ids and other metadata are ignored.

    A null role or text becomes the empty string. Null, malformed and unrecognised records are kept
    with null ``layout`` and ``turns``; use their ``field_paths`` to declare any missing layout.
    """
    layout_names = _index_names_by_fingerprint(layouts)
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    layout_lookup = F.map_from_arrays(
        F.lit(list(layout_names)), F.lit(list(layout_names.values()))
    )

    def detect_layout(paths: Column) -> Column:
        fingerprint = F.sha2(
            F.array_join(F.array_intersect(F.lit(known_paths), paths), "\n"), 256
        )
        return F.struct(
            paths.alias("field_paths"),
            fingerprint.alias("fingerprint"),
            F.try_element_at(layout_lookup, fingerprint).alias("layout"),
        )

    def convert_record(value: Column) -> Column:
        def with_turns(detected: Column) -> Column:
            cases = (
                F.when(detected["layout"] == layout.name, layout.turns(value))
                for layout in layouts
            )
            return detected.withField("turns", F.coalesce(*cases))

        return evaluate_once(
            evaluate_once(field_paths(value, depth), detect_layout), with_turns
        )

    return expand_struct(
        records, evaluate_once(_as_variant(records, as_column(record)), convert_record)
    )


def field_paths(value: Column, depth: int) -> Column:
    """Return a variant's sorted leaf paths, such as ``messages[].role``, up to ``depth`` levels."""

    def build_node(path: Column, content: Column) -> Column:
        return F.struct(path.alias("path"), content.alias("content"))

    def expand_node(parent: Column) -> Column:
        path, content = parent["path"], parent["content"]
        members = F.transform(
            F.map_entries(F.try_variant_get(content, "$", "map<string,variant>")),
            lambda member: build_node(
                F.concat_ws(".", path, member["key"]), member["value"]
            ),
        )
        items = F.transform(
            F.try_variant_get(content, "$", "array<variant>"),
            lambda item: build_node(F.concat(null_to_empty(path), F.lit("[]")), item),
        )
        return F.coalesce(members, items, F.array(parent))

    leaves = F.array(build_node(F.lit(None).cast("string"), value))
    for _ in range(depth):
        leaves = F.flatten(F.transform(leaves, expand_node))
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def _as_variant(records: DataFrame, record: Column) -> Column:
    dtype = records.select(record).schema[0].dataType
    if isinstance(dtype, VariantType):
        return record
    return (
        F.try_parse_json(record)
        if isinstance(dtype, StringType)
        else F.to_variant_object(record)
    )


def _index_names_by_fingerprint(layouts: Iterable[Layout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} have the same fields"
                )
    return names
