"""Tests for per-site boilerplate line removal."""

from tests.comparing import assert_matches_arrow_table, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    run_sql,
    with_conflicting_columns,
)
from wardhouse.llm.definitions import DOCUMENTS_WITHOUT_BOILERPLATE_SQL
from wardhouse.llm.jobs import documents_without_boilerplate
from wardhouse.llm.line_dedup import extract_host, remove_boilerplate_lines


def make_site_rows(
    site: str | None, num_pages: int, num_with_footer: int, first_id: int
) -> list[tuple]:
    return [
        (first_id + n, f"own {first_id + n}" + "\nfooter" * (n < num_with_footer), site)
        for n in range(num_pages)
    ]


def test_removes_line_only_from_sites_where_it_exceeds_ratio(spark, nothing_broadcast):
    rows = (
        make_site_rows("at", 20, 5, 0)
        + make_site_rows("above", 20, 6, 100)
        + make_site_rows(None, 4, 3, 200)
    )
    rows += make_site_rows("too small to tell", 2, 2, 300)
    cleaned_df = remove_boilerplate_lines(documents(spark, rows), "source", ratio=0.25)
    assert collect_sorted_rows(cleaned_df) == [
        (
            doc_id,
            text.removesuffix("\nfooter") if source in ("above", None) else text,
            source,
        )
        for doc_id, text, source in rows
    ]


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, "menu\n\na\n menu\r\n"),
        (2, "menu"),
        (3, f"{long_text}\nmenu"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "echo\necho\necho"), *[(None, "copy")] * 3]
    input_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate_lines(input_df, "source", count_as="removed")
    assert cleaned_df.columns == [*input_df.columns, "removed"]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed") == [
        *[(None, "", 1)] * 3,
        (1, "\na\n", 2),
        (2, "", 1),
        (3, long_text, 1),
        (4, None, 0),
        (5, "", 0),
        (6, "echo\necho\necho", 0),
    ]
    assert_conflicting_columns_preserved(cleaned_df)
    assert remove_boilerplate_lines(documents(spark, []), "source").isEmpty()


def test_handles_site_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(150_000))
    pages_df = documents(
        spark, [(doc_id, f"{boilerplate}\nown {doc_id}") for doc_id in range(3)]
    )
    cleaned_df = remove_boilerplate_lines(pages_df, "source")
    assert collect_sorted_rows(cleaned_df, "text") == [
        ("own 0",),
        ("own 1",),
        ("own 2",),
    ]


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2",
        "https://a.example",
        "not a url",
        None,
    ]
    pages_df = documents(
        spark, [(doc_id, "menu", url) for doc_id, url in enumerate(urls)]
    )
    cleaned_df = remove_boilerplate_lines(pages_df, extract_host("source"))
    assert [text for _, text, _ in collect_sorted_rows(cleaned_df)] == [
        "",
        "",
        "",
        "menu",
        "menu",
    ]


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    expected = run_sql(data_dir, "documents", DOCUMENTS_WITHOUT_BOILERPLATE_SQL)
    assert_matches_arrow_table(
        documents_without_boilerplate(spark, str(data_dir)), expected
    )
