from pyspark.sql.functions import col, explode, lit, sequence

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    assert_scalable_plan,
    settings,
)
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, prose
from tillhouse.crosscheck import load_crosscheck_sql
from tillhouse.llm import queries
from tillhouse.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tillhouse.operators import skew


def test_line_dedup_matches_reference_sql_with_salting(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = queries.line_dedup(spark, corpus_dir)
        assert_matches_sql(result, corpus_dir, load_crosscheck_sql("llm", "line_dedup"))
    assert_scalable_plan(result)


def test_threshold_counts_distinct_sites_not_occurrences(frame):
    cases = [
        (1, "menu\nown\n\nlocal\nmenu", "a", "own\n\nlocal", 2),
        (1, "local\n menu\r\n", "a", "local\n", 1),
        (2, "menu", "", "", 1),
        (2, "menu", "", "", 1),
        (None, "local\n\nmenu\nMenu", None, "local\n\nMenu", 1),
        (3, None, "c", None, 0),
    ]
    docs = frame("doc_id int, text string, host string", [case[:3] for case in cases])
    assert_rows_equal(
        remove_boilerplate(docs, site="host", min_sites=2),
        [(doc_id, text, site, n_removed) for doc_id, _, site, text, n_removed in cases],
    )


def test_removes_boilerplate_but_preserves_body_of_duplicate_pages(frame):
    title = "A title"
    paragraphs = [prose(n, 60) for n in range(3)]
    # Apply a synthetic edit to every paragraph so the near-duplicates share only the title line.
    near_duplicates = [
        "\n".join([title, *(f"{text} {n}" for text in paragraphs)]) for n in range(15)
    ]
    exact_duplicates = ["\n".join([title, *paragraphs])] * 15
    bodies = [
        *exact_duplicates,
        *near_duplicates,
        *(prose(n, 60) for n in range(10, 19)),
    ]
    rows = [(n, f"menu\n{body}", f"site {n}") for n, body in enumerate(bodies)]
    cleaned_df = remove_boilerplate(
        frame("doc_id int, text string, source string", rows)
    )
    assert_rows_equal(cleaned_df.select("doc_id", "text"), list(enumerate(bodies)))


def test_preserves_text_of_widely_quoted_page(frame):
    quoted_text = prose("quoted", 30)
    bodies = {n: prose(n, 600) for n in (2, 3, None)}
    rows = [
        (1, quoted_text, "a"),
        *((n, f"{text}\n{quoted_text}", f"site {n}") for n, text in bodies.items()),
    ]
    cleaned_df = remove_boilerplate(
        frame("doc_id int, text string, source string", rows), min_sites=3
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, quoted_text), *bodies.items()]
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [*range(490, 510), 100, 5000]
    lines_df = spark.range(1).select(
        explode(lit(site_counts).cast("array<long>")).alias("line_hash")
    )
    site_offset = col("line_hash") * 10_000
    lines_df = lines_df.withColumn(
        "site", explode(sequence(site_offset + 1, site_offset + col("line_hash")))
    )
    boilerplate_df, _ = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=500, sketch_bits=7
    )
    assert_rows_equal(
        boilerplate_df, [(n_sites,) for n_sites in site_counts if n_sites >= 500]
    )


def test_handles_edge_case_rows(odd_docs):
    assert_rows_equal(
        remove_boilerplate(odd_docs),
        [(*row, *CONFLICTING_COLUMNS, 0) for row in EDGE_CASE_DOCUMENTS],
    )
    assert_rows_equal(remove_boilerplate(odd_docs.limit(0)), [])


def test_handles_document_with_many_lines(frame):
    rows = [(1, "menu\nown\n" * 50_000, "a"), (2, "menu", "b")]
    cleaned_df = remove_boilerplate(
        frame("doc_id int, text string, source string", rows), min_sites=2
    )
    assert_rows_equal(cleaned_df, [(1, "own\n" * 50_000, "a", 50_000), (2, "", "b", 1)])
