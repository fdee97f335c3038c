"""Split CSV files into records, handling line breaks inside quoted fields.

With RFC 4180 quoting, a line break ends a record if and only if an even number of quotes precedes
it. A large file can therefore be split across tasks like any text file: the first pass counts the
quotes in each block, and the second uses their parity to tell whether a block starts mid-record.
Only the few records that span a block boundary are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_by_name
from wardhouse.sources.filesystem import Location
from wardhouse.workers import prepare_workers

# Files up to this size are split into records by one task, in one pass, entirely in the JVM.
WHOLE_FILE_BYTES = 24 * 1024 * 1024
# Minimum input size that justifies the overhead of an additional task.
LEAST_TASK_BYTES = 2 * 1024 * 1024

_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?)++'
_JOINED_SCHEMA = pa.schema(
    {"file": pa.string(), "block": pa.int64(), "piece": pa.int64(), "text": pa.binary()}
)
_RECORDS_PER_BATCH = 4096


def read_data_records(spark: SparkSession, files: Sequence[Location]) -> DataFrame:
    """Return ``file`` and ``record`` for each CSV record, skipping headers and blank lines."""
    small = [
        file
        for file in files
        if file.size <= WHOLE_FILE_BYTES and not file.is_compressed
    ]
    large = [
        file for file in files if file.size > WHOLE_FILE_BYTES or file.is_compressed
    ]
    strategies = ((_read_whole_files, small), (_read_split_files, large))
    return union_by_name(
        read(spark, file_group) for read, file_group in strategies if file_group
    )


def has_odd_quotes(line: Column, quote: Column) -> Column:
    """Return 1 if the line's quote count is odd (it opens or closes a multiline field), else 0."""
    return (
        F.octet_length(line) - F.octet_length(F.replace(line, quote, F.lit("")))
    ) % 2


def _read_whole_files(spark: SparkSession, files: list[Location]) -> DataFrame:
    paths = [file.pattern for file in files]
    records = F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD), 0)).alias(
        "at", "record"
    )
    contents = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    indexed_records = contents.select(
        F.col("_metadata.file_path").alias("file"), records
    )
    # Parsing costs more than splitting, so repartition if there are too few files to use all cores.
    max_partitions = sum(file.size for file in files) // LEAST_TASK_BYTES
    num_partitions = min(max_partitions, spark.sparkContext.defaultParallelism)
    if num_partitions > 2 * len(files):
        indexed_records = indexed_records.repartition(num_partitions, "file", "at")
    return indexed_records.filter("at > 0").drop("at")


def _read_split_files(spark: SparkSession, files: list[Location]) -> DataFrame:
    prepare_workers(spark)
    paths = [file.pattern for file in files]
    # Both passes must see the same blocks, even if the cluster scales up between them.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS block", "value"
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_with_fragments = (
        lines.groupBy("file", "block")
        .agg(F.sum(has_odd_quotes(F.col("value"), F.lit('"'))).alias("odd"))
        .withColumn("odd_before", F.zeroifnull(F.sum("odd").over(preceding)))
        .filter("odd_before % 2 = 1 OR odd % 2 = 1")
    )

    def assemble_records(how: str) -> DataFrame:
        # The broadcast side has at most one row per block, and the join preserves line order.
        joined = lines.join(F.broadcast(blocks_with_fragments), ["file", "block"], how)
        udf_input = joined.selectExpr(
            "file", "block", "zeroifnull(odd_before)", "binary(value)"
        )
        return udf_input.mapInArrow(
            _join_lines, "file string, block long, piece long, text binary"
        )

    merged_text = F.expr(
        "listagg(string(text), '\\n') WITHIN GROUP (ORDER BY block) AS text"
    )
    cross_block = (
        assemble_records("inner")
        .filter("piece IS NOT NULL")
        .groupBy("file", "piece")
        .agg(merged_text)
    )
    single_block = (
        assemble_records("left")
        .filter("piece IS NULL")
        .selectExpr("file", "string(text) AS text")
    )
    record = F.rtrim("text", F.lit("\r")).alias("record")
    return (
        union_by_name([single_block, cross_block])
        .select("file", record)
        .filter("record != ''")
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records = (
        (file, block, record_id, text)
        for (file, block, odd_before), lines in groupby(rows, lambda row: row[:3])
        for record_id, text in _block_records(
            (line[3] for line in lines), odd_before, block == 0
        )
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _JOINED_SCHEMA)


def _block_records(
    lines: Iterable[bytes], odd_quote_lines: int, has_header: bool
) -> Iterator[tuple[int | None, bytes]]:
    """Yield a block's records. Fragments of a cross-block record share an ID; others get None."""
    buffer = []
    record_id = odd_quote_lines // 2 if odd_quote_lines % 2 else None
    for line in lines:
        buffer.append(line)
        odd_quote_lines += line.count(b'"') % 2
        if odd_quote_lines % 2 == 0:
            if has_header:
                has_header = not line.strip(b"\r")
            else:
                yield record_id, b"\n".join(buffer)
            buffer, record_id = [], None
    if buffer:
        yield odd_quote_lines // 2, b"\n".join(buffer)
