import random
import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    assert_scalable_plan,
    settings,
)
from tests.llm.plain import phrase_matches
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    TEXTS_SCHEMA,
    prose,
)
from tillhouse.crosscheck import load_crosscheck_sql
from tillhouse.llm import postings, queries
from tillhouse.llm.decontamination import measure_contamination, drop_contaminated
from tillhouse.llm.postings import PositionalIndex
from tillhouse.operators import skew

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_contamination_matches_reference_sql(spark, corpus_dir):
    result = queries.benchmark_contamination(spark, corpus_dir).drop("n_near_items")
    assert_matches_sql(
        result, corpus_dir, load_crosscheck_sql("llm", "benchmark_contamination")
    )
    assert_scalable_plan(result)


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, 2**20), (2, -1)])
def test_index_search_matches_brute_force(
    spark, frame, tmp_path, monkeypatch, slop, broadcast_bytes
):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randrange(40)) for _ in range(30)]
    phrases = [rng.choices("aaabbcde", k=rng.randint(1, 6)) for _ in range(30)]
    monkeypatch.setattr(postings, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(postings, "_BLOCK_WORDS", 5)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)

    PositionalIndex.build(
        frame(TEXTS_SCHEMA, list(enumerate(map(" ".join, texts)))), f"{tmp_path}/index"
    )
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        phrases_df = frame(
            "phrase_id int, terms array<string>", list(enumerate(phrases))
        )
        matches_df = index.search(phrases_df, slop).join(index.documents, "doc_no")
        assert_rows_equal(
            matches_df.select("doc_id", "phrase_id", "start", "end", "distance"),
            [
                (doc_id, phrase_id, *match)
                for doc_id, words in enumerate(texts)
                for phrase_id, phrase in enumerate(phrases)
                for match in phrase_matches(words, phrase, slop)
            ],
        )


def test_reports_ngram_matches_and_applies_threshold(frame):
    item_words = re.findall(r"\w+", prose("item", 15))
    items = [
        (1, " ".join(item_words)),
        (2, "Été, two"),
        (2, "ÉTé two!"),
        (None, "nameless"),
    ]
    cases = [
        ("-".join(item_words).upper(), 15, 15, [1], [], True),
        (" ".join(item_words[:12]), 12, 0, [], [], False),
        (" ".join([*item_words[:7], "extra", *item_words[7:]]), 16, 0, [], [1], False),
        (f"{prose(1, 247)} {' '.join(item_words[2:])}", 260, 13, [1], [], True),
        (f"{prose(1, 248)} {' '.join(item_words[2:])}", 261, 13, [1], [], False),
        ("Été TWO nameless", 3, 3, [2], [], True),
        ("été two", 2, 0, [], [], False),
        (None, 0, 0, [], [], False),
    ]
    index = PositionalIndex.build(
        frame(TEXTS_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)])
    )
    report_df = measure_contamination(
        index, frame(BENCHMARK_SCHEMA, [*items, (3, None), (4, "?!")]), slop=1
    )
    assert_rows_equal(
        report_df.drop("text_key"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_handles_edge_case_rows(frame, odd_docs, cluttered):
    leaked_texts = [prose(1, 80), prose(3, 80)]
    benchmark_df = cluttered(frame(BENCHMARK_SCHEMA, list(enumerate(leaked_texts))))
    assert_rows_equal(
        drop_contaminated(odd_docs, benchmark_df),
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_DOCUMENTS
            if row[1] not in leaked_texts
        ],
    )


def test_empty_benchmark_drops_no_documents(frame, odd_docs):
    assert drop_contaminated(odd_docs, frame(BENCHMARK_SCHEMA)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
