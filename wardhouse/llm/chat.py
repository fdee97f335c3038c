"""Chat formatting: render conversations in any known layout as templated text with a loss mask.

Layout detection, escaping, rendering and parsing are all native Spark expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.llm.chat_layouts import LAYOUTS, Layout, extract_canonical_turns
from wardhouse.llm.expressions import evaluate_once, integer_divide
from wardhouse.llm.frames import broadcast_if_small, expand_struct
from wardhouse.operators.numbering import number_rows
from wardhouse.scratch import scratch_table

POSITIONS_PER_PART = 256
ROWS_PER_PIECE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, ``separator``, text, ``end``.

    These markers and the ``reserved`` strings, which tokenizers commonly treat as special, are
    escaped in roles and texts: a backslash is inserted after their first character, and existing
    backslashes are doubled. Escaping prevents a text from injecting a turn and is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or overlaps itself"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of the ``formatted`` text and its ``loss_spans``.

        Each span holds the zero-based ``start`` and the ``length``, in code points, of the text of
        a ``trained_role`` turn.
        """

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.separator)
            )
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        def join_segments(segments: Column) -> Column:
            texts = F.transform(
                segments, lambda s: F.concat(s["head"], s["body"], F.lit(self.end))
            )
            return F.struct(
                F.array_join(texts, "").alias("formatted"),
                self._loss_spans(segments).alias("loss_spans"),
            )

        return evaluate_once(F.transform(turns, build_segment), join_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns; the inverse of ``render``."""

        def parse_turn(segment: Column) -> Column:
            inner = F.substr(segment, F.lit(len(self.start) + 1))
            role, text = (
                F.split_part(inner, F.lit(self.separator), F.lit(i)) for i in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.filter(
            F.split(formatted, re.escape(self.end)), lambda segment: segment != ""
        )
        return F.transform(segments, parse_turn)

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss spans."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["length"])
            ),
        )

    def _loss_spans(self, segments: Column) -> Column:
        def build_state(offset: Column, spans: Column) -> Column:
            return F.struct(offset.alias("written"), spans.alias("spans"))

        def accumulate(acc: Column, segment: Column) -> Column:
            start = acc["written"] + F.length(segment["head"])
            length = F.length(segment["body"])
            spans = acc["spans"]
            span = F.struct(start.alias("start"), length.alias("length"))
            updated_spans = F.when(
                segment["trained"], F.array_append(spans, span)
            ).otherwise(spans)
            return build_state(start + length + len(self.end), updated_spans)

        empty_spans = F.array().cast("array<struct<start:int,length:int>>")
        return F.aggregate(segments, build_state(F.lit(0), empty_spans), accumulate)[
            "spans"
        ]


def format_records(
    records: DataFrame,
    record: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format records that each contain a complete conversation, without a shuffle.

    Adds the columns from ``extract_canonical_turns``, then ``formatted`` and ``loss_spans``. The
    last two are null for records with an unknown layout.
    """
    return expand_struct(
        extract_canonical_turns(records, record, layouts),
        template.render(F.col("turns")),
    )


def format_conversations(
    records: DataFrame,
    record: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    *,
    conversation: str = "conv_id",
    position: str = "turn",
    part_positions: int = POSITIONS_PER_PART,
    piece_rows: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Format conversations that span multiple rows, ordered by an integer ``position``.

    Returns ``conversation``, ``part``, ``piece``, ``formatted``, ``loss_spans`` and ``n_unknown``,
    the number of records with an unknown layout, which contribute no turns. A part covers
    ``part_positions`` positions and is split into pieces if duplicate positions give it more than
    ``piece_rows`` rows. This distributes any large conversation across tasks; order by part and
    piece to reassemble its text.

    Rows are not deduplicated. Ties on position are broken by role and text, null positions sort
    last, and rows with a null conversation id are grouped into one conversation.
    """
    bucketed = records.select(
        F.col(conversation).alias("conversation"),
        position_to_part(F.col(position), part_positions).alias("part"),
        _position_nulls_last(F.col(position)).alias("position"),
        as_column(record).alias("record"),
    )
    parsed_turns = F.when(F.col("turns").isNotNull(), F.struct("position", "turns"))
    parts = (
        _assign_turn_pieces(bucketed, layouts, piece_rows)
        .groupBy("conversation", "part", "piece")
        .agg(
            F.flatten(F.sort_array(F.collect_list(parsed_turns))["turns"]).alias(
                "turns"
            ),
            F.count_if(F.col("turns").isNull()).alias("n_unknown"),
        )
    )
    return expand_struct(parts, template.render(F.col("turns"))).drop("turns")


def position_to_part(
    position: Column, part_positions: int = POSITIONS_PER_PART
) -> Column:
    """Return the conversation part that ``format_conversations`` assigns to a position."""
    return integer_divide(_position_nulls_last(position), part_positions)


def _assign_turn_pieces(
    bucketed: DataFrame, layouts: Sequence[Layout], piece_rows: int
) -> DataFrame:
    """Extract each record's turns and assign its ``piece``, sorting only rows in skewed parts."""
    part_key = F.struct("conversation", "part")
    part_sizes = bucketed.groupBy(part_key.alias("crowded")).count()
    skewed_parts = scratch_table(part_sizes.filter(F.col("count") > piece_rows))
    sort_cols = ["conversation", "part", "position", "turns"]
    turns = extract_canonical_turns(bucketed, "record", layouts).selectExpr(
        *sort_cols, "0L AS piece"
    )
    if skewed_parts.isEmpty():
        return turns
    skewed_keys = broadcast_if_small(skewed_parts)
    regular, skewed = (
        turns.join(skewed_keys, part_key == F.col("crowded"), how)
        for how in ("anti", "semi")
    )
    # A materialised row id lets the sort spread duplicates across tasks, consistently on retries.
    with_row_id = scratch_table(
        skewed.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = number_rows(with_row_id, "number", [*sort_cols, "copy"])
    with_piece = numbered.withColumn(
        "piece", integer_divide(F.col("number") - 1, piece_rows)
    )
    return regular.union(with_piece.select(regular.columns))


def _position_nulls_last(position: Column) -> Column:
    return F.coalesce(position.cast("bigint"), F.lit((1 << 63) - 1))
