"""End-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, prose, with_conflicting_columns
from wardhouse.llm.jobs import resolve_tokenizer_path
from wardhouse.scratch import scratch_table

FOOTER = "This sentence ends many pages of the site."


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(doc_id, f"{prose(doc_id)}\n{FOOTER}", "large") for doc_id in range(10)]
    rows += [
        (10, f"{prose(0)} More.", "large"),
        (11, f"{prose(11)}\nBack to top", None),
    ]
    rows += [(11, rows[-1][1], None), (12, None), (13, ""), (None, "spam " * 100)]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.lit(-1))
    )
    columns, results = docs.columns, {}
    for name, stage in STAGES:
        assert docs.columns == columns
        docs = scratch_table(stage(spark, docs, ""))
        results[name] = docs.collect()

    def count_ids(stage_name: str) -> Counter:
        return Counter(row.doc_id for row in results[stage_name])

    assert (
        count_ids("quality_rules")
        == count_ids("line_dedup")
        == Counter([*range(12), 11])
    )
    assert {row.text for row in results["near_dedup"]} == {
        *map(prose, range(10)),
        prose(11),
    }
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert count_ids("near_dedup") == Counter([*range(10), 11])
    assert (
        count_ids("source_mixing")[11] == 3 and count_ids("source_mixing").total() == 11
    )
    assert count_ids("bpe_encoding") == count_ids("source_mixing")
    reference = Tokenizer.from_file(resolve_tokenizer_path())
    for row in results["bpe_encoding"]:
        assert row.token_ids == reference.encode(prose(row.doc_id)).ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
