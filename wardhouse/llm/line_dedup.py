"""Line deduplication: drop lines that appear on more than a given fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column
from wardhouse.llm.expressions import evaluate_once, sorted_contains, trim_whitespace
from wardhouse.llm.frames import (
    broadcast_if_small,
    get_unused_column_name,
    expand_struct,
)
from wardhouse.scratch import scratch_table

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased host of a URL, or null if the URL is malformed or has no host."""
    return F.lower(F.try_parse_url(as_column(url), F.lit("HOST")))


def find_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    *,
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of a host's pages and at least ``min_pages``.

    Returns ``host``, ``line_hash``, ``line_pages`` and ``host_pages``. Without ``min_pages``,
    every line of a small site would exceed the ratio. Lines are shuffled only as 64-bit hashes, and
    map-side aggregation prevents skew from large hosts or common lines.
    """
    host_texts = pages.select(as_column(host).alias("host"), F.col(text).alias("text"))
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: trim_whitespace(line) != ""
    )
    hashes = F.array_distinct(F.transform(non_blank_lines, _line_hash))
    line_counts = (
        host_texts.select("host", F.explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    host_counts = host_texts.groupBy(F.col("host").alias("site")).agg(
        F.count("*").alias("host_pages")
    )
    return (
        line_counts.join(host_counts, F.col("host").eqNullSafe(F.col("site")))
        .filter(F.col("line_pages") / F.col("host_pages") > ratio)
        .drop("site")
    )


def remove_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    *,
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove from ``text`` all lines that ``find_boilerplate_lines`` flags for the page's host.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept.
    ``count_as`` names an optional output column for the number of lines removed.

    Every row counts as a page, including duplicates, and pages with a null host form one group.
    Null text stays null, and pages containing only boilerplate are kept with empty text.

    A host's boilerplate list is bounded by its mean lines per page divided by ``ratio``, so it
    does not grow with the page count. If the combined lists are small, they are broadcast and no
    text is shuffled; otherwise adaptive query execution splits the skewed partitions.
    """
    lookup_col = get_unused_column_name(pages, "site")
    boilerplate_by_host = scratch_table(
        find_boilerplate_lines(pages, host, text=text, ratio=ratio, min_pages=min_pages)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line_hash")).alias("hashes"))
        .select(F.struct("host", "hashes").alias(lookup_col))
    )
    join_condition = as_column(host).eqNullSafe(F.col(lookup_col)["host"])
    boilerplate_hashes = F.coalesce(F.col(lookup_col)["hashes"], F.array())

    def build_result(lines: Column, content_lines: Column) -> Column:
        removed_count = F.zeroifnull(
            F.array_size(lines) - F.array_size(content_lines)
        ).cast("bigint")
        count_cols = [removed_count.alias(count_as)] if count_as else []
        return F.struct(F.array_join(content_lines, "\n").alias(text), *count_cols)

    def clean_lines(lines: Column) -> Column:
        content_lines = F.filter(
            lines, lambda line: ~sorted_contains(boilerplate_hashes, _line_hash(line))
        )
        return evaluate_once(
            content_lines, lambda filtered_lines: build_result(lines, filtered_lines)
        )

    joined = pages.join(broadcast_if_small(boilerplate_by_host), join_condition, "left")
    return expand_struct(joined, evaluate_once(F.split(text, "\n"), clean_lines)).drop(
        lookup_col
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(trim_whitespace(line))
