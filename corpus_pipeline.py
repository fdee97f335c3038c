"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Edge-case rows are handled as defined by the operators in ``wardhouse.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.jobs import (
    SOURCE_WEIGHTS,
    read_table,
    compute_token_digests,
    resolve_tokenizer_path,
)
from wardhouse.llm.line_dedup import remove_boilerplate_lines
from wardhouse.llm.mixing import cyclic_weights, mix_sources
from wardhouse.llm.near_duplicates import drop_near_duplicates
from wardhouse.llm.quality import filter_by_quality
from wardhouse.scratch import scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or mostly low-quality documents."""
    return _with_char_count(filter_by_quality(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. Rows are kept even if their text becomes empty."""
    return _with_char_count(remove_boilerplate_lines(docs, "source"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that sources reach their target share of words.

    Texts without words are never sampled.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).whole_documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ids (empty for null) and digests of the ids and decoded text."""
    return compute_token_digests(docs, resolve_tokenizer_path(), "source", "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
