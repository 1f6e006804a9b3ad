import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.samples import DOCUMENTS_SCHEMA, make_document, prose
from tillhouse.storage.scratch import materialize

QUESTION = prose("question", 30)


@pytest.fixture(scope="module")
def tables_dir(frame, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    frame("item_id int, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def run_pipeline_stages(spark, docs, tables_dir):
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, tables_dir))
        assert filtered_df.dtypes == docs.dtypes, name
        docs = filtered_df
    return final_stage(spark, docs, tables_dir)


def test_pipeline_applies_every_stage(spark, frame, tables_dir, tiktoken_ids):
    clean_texts = {n: prose(n, 1500, ["aa", "bb"][n % 2]) for n in range(12)}
    docs = [
        *(
            make_document(
                n, f"Notice\n{clean_texts[n]}", ["aa", "bb"][n % 2], f"site {n}"
            )
            for n in clean_texts
        ),
        make_document(20, "12345 !!!"),
        make_document(21, clean_texts[0]),
        make_document(22, f"{clean_texts[2].upper()} kalo"),
        make_document(23, f"{prose(23, 100)} {QUESTION}"),
    ]
    frame(DOCUMENTS_SCHEMA, docs).write.parquet(f"{tables_dir}/documents.parquet")
    assert_rows_equal(
        corpus_pipeline.run(spark, tables_dir),
        [
            (n, len(tiktoken_ids(text)), tiktoken_ids(text), True)
            for n, text in clean_texts.items()
        ],
    )


def test_deduplicates_mirrored_pages_to_one_intact_copy(
    spark, frame, tables_dir, tiktoken_ids
):
    pages = {
        base_id: "\n".join(prose((base_id, n), 500) for n in range(6))
        for base_id in (0, 100)
    }
    docs = [
        make_document(
            base_id + n,
            text if n < 15 else f"{text}\n{prose(n, 1)}",
            source=f"site {n % 15}",
        )
        for base_id, text in pages.items()
        for n in range(30)
    ]
    tokens_df = run_pipeline_stages(spark, frame(DOCUMENTS_SCHEMA, docs), tables_dir)
    assert_rows_equal(
        tokens_df.select("doc_id", "token_ids"),
        [(n, tiktoken_ids(text)) for n, text in pages.items()],
    )


def test_handles_edge_case_rows(spark, odd_docs, tables_dir):
    tokens_df = run_pipeline_stages(spark, odd_docs, tables_dir).select(
        "doc_id", "round_trips"
    )
    assert_rows_equal(tokens_df, [(n, True) for n in (1, 1, None, None, 6, 7)])


def test_handles_empty_corpus(spark, frame, tables_dir):
    assert_rows_equal(
        run_pipeline_stages(spark, frame(DOCUMENTS_SCHEMA), tables_dir), []
    )
