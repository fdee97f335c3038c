"""Jobs that run each operator on a full input table with production settings.

Jobs with large outputs report digests instead of the full data.
"""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.bpe import encode_and_decode
from wardhouse.llm.chat import (
    ROWS_PER_PIECE,
    ChatTemplate,
    format_conversations,
    position_to_part,
)
from wardhouse.llm.expressions import null_to_empty
from wardhouse.llm.frames import broadcast_if_small
from wardhouse.llm.html_text import extract_main_text
from wardhouse.llm.language import identify_languages, train_language_model
from wardhouse.llm.line_dedup import remove_boilerplate_lines
from wardhouse.llm.minhash import MinHash
from wardhouse.llm.mixing import cyclic_weights, mix_sources
from wardhouse.llm.near_duplicates import cluster_near_duplicates
from wardhouse.llm.quality import assess_quality
from wardhouse.llm.search import quantise, top_k
from wardhouse.llm.sharding import shard_records, write_shards
from wardhouse.scratch import scratch_folder, scratch_table
from wardhouse.session import with_defaults

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return with_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path to ``TOKENIZER`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def compute_chat_digests(
    turn_rows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and return round-trip digests.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a line feed.
    ``loss_sha256`` covers the unescaped text under the loss mask. Partial SHA-256 digests cannot be
    merged, so unlike the formatting step, this report reassembles long conversations.
    """
    formatted = F.col("formatted")
    parsed_part = F.struct(
        "part",
        "piece",
        template.parse(formatted).alias("turns"),
        F.array_join(template.trained_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    parts = format_conversations(turn_rows, F.struct("role", "text"), template)
    part = position_to_part(F.col("turn"))
    is_long = (F.min(part) < F.max(part)) | (F.count("*") > ROWS_PER_PIECE)
    length_flags = turn_rows.groupBy("conv_id").agg(is_long.alias("is_long"))
    long_conversations = broadcast_if_small(
        scratch_table(length_flags.filter("is_long"))
    )
    single_part, multi_part = (
        parts.join(
            long_conversations,
            F.col("conversation").eqNullSafe(F.col("conv_id")),
            join_type,
        )
        for join_type in ("left_anti", "left_semi")
    )
    reassembled = multi_part.groupBy("conversation").agg(
        F.sort_array(F.collect_list(parsed_part)), F.sum(F.length(formatted))
    )
    conversations = reassembled.union(
        single_part.select("conversation", F.array(parsed_part), F.length(formatted))
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.trained", "")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return conversations.toDF("conv_id", "parts", "formatted_chars").select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated boilerplate lines from each document, using ``source`` as the host."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate_lines(documents, "source", count_as="n_removed_lines")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("embedding"))
    neighbours = top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def compute_token_digests(
    documents: DataFrame, tokenizer: str, *extra_cols: str
) -> DataFrame:
    """Encode and decode each text, returning digests of both results followed by ``extra_cols``."""
    tokenized = encode_and_decode(documents, tokenizer)
    token_ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``compute_token_digests`` on all documents."""
    return compute_token_digests(
        read_table(spark, folder, "documents"), resolve_tokenizer_path()
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal counts."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("failed_rules").cast("bigint").alias("n_removed_lines"),
        "removed_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    mix = mix_sources(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    usage = mix.usage().withColumnRenamed("id", "doc_id")
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards balanced by byte size and return a per-document manifest."""
    text = null_to_empty(F.col("text"))
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = shard_records(documents, SHARDS, size=size)
    return write_shards(sharded, f"{scratch_folder(spark, 'shards')}/documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using a similarity threshold of 0.85."""
    documents = read_table(spark, folder, "documents")
    return cluster_near_duplicates(documents, MinHash(threshold=Fraction(85, 100)))
