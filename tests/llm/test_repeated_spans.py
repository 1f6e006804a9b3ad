import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import (
    assert_rows_equal,
    assert_scalable_plan,
    settings,
    read_source_rows,
)
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    TEXTS_SCHEMA,
    prose,
)
from tillhouse.llm import queries
from tillhouse.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tillhouse.operators import skew


def test_sentences_split_on_terminal_punctuation_and_newlines():
    sentences = ['\n He said "no." ', "Pi is 3.14!  ", "A title\n\n", "好。", "The end"]
    assert split_sentences("".join(sentences)) == sentences


@given(st.lists(st.text('a.!"\n 。', max_size=12), min_size=200))
def test_sentence_splitting_preserves_non_blank_text(texts):
    for text in texts:
        assert "".join(split_sentences(text)) == (text if text.strip() else "")


@pytest.mark.parametrize(
    "text", [" same" * 99, prose(1, 99, "cc", 99).replace(" ", " \t\xa0")]
)
def test_long_sentence_is_split_into_short_segments(text):
    segments = split_sentences(text)
    assert "".join(segments) == text
    assert all(1 <= len(segment.split()) <= 15 for segment in segments)


@pytest.mark.parametrize("sentence_words", [1, 10, 30, 60])
def test_keeps_only_first_occurrence_of_long_passage(frame, sentence_words):
    passage = prose("passage", 60, sentence_words=sentence_words)
    contexts = {n: (f"{prose(n, 40)}\n", prose(-n, 40)) for n in (7, 3, 9)}
    docs_df = frame(
        TEXTS_SCHEMA,
        [
            (n, f"{prefix}{passage}\n{suffix}")
            for n, (prefix, suffix) in contexts.items()
        ],
    )
    assert_rows_equal(
        remove_repeated_spans(docs_df).select("doc_id", "text"),
        [
            (n, prefix + f"{passage}\n" * (n == 3) + suffix)
            for n, (prefix, suffix) in contexts.items()
        ],
    )


@pytest.mark.parametrize("sentence_words", [18, 26, 200])
def test_removes_duplicate_passage_not_aligned_to_sentence_boundaries(
    frame, sentence_words
):
    originals = {n: prose(n, 200, sentence_words=sentence_words) for n in range(100)}
    passages = {n: text.split()[n : n + 50] for n, text in originals.items()}
    quoting_docs = [
        (100 + n, f"Own start {' '.join(words)} own end")
        for n, words in passages.items()
    ]
    result_df = remove_repeated_spans(
        frame(TEXTS_SCHEMA, [*originals.items(), *quoting_docs])
    )
    cleaned_texts = dict(result_df.select("doc_id", "text").collect())
    for n, words in passages.items():
        assert cleaned_texts[n] == originals[n]
        assert not any(
            " ".join(words[i : i + 3]) in cleaned_texts[100 + n] for i in range(15, 33)
        )


def test_keeps_short_duplicates_and_deduplicates_within_document(frame):
    unique_text, passage = prose(1, 30), prose(2, 30)
    rows = [
        (1, "Yes. No. Maybe."),
        (2, "Yes. No. Maybe."),
        (3, f"{passage} {unique_text}  {passage}\nEnd"),
    ]
    assert_rows_equal(
        remove_repeated_spans(frame(TEXTS_SCHEMA, rows)),
        [
            (1, "Yes. No. Maybe.", 3, 0, 0),
            (2, "Yes. No. Maybe.", 3, 0, 0),
            (3, f"{passage} {unique_text}\nEnd", 10, 3, len(passage) + 2),
        ],
    )


def test_sample_corpus_matches_sequential_dedup_in_id_order(
    spark, corpus_dir, monkeypatch
):
    seen_spans, expected = set(), []
    for row in sorted(
        read_source_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        sentences, duplicate_indices = split_sentences(row["text"]), set()
        for start, end, _ in SpanRule().spans(sentences):
            span = tuple("".join(sentences[start:end]).split())
            duplicate_indices |= set(range(start, end)) if span in seen_spans else set()
            seen_spans.add(span)
        cleaned_text = "".join(
            text for n, text in enumerate(sentences) if n not in duplicate_indices
        )
        expected.append((row["doc_id"], cleaned_text.split(), len(duplicate_indices)))

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.substring_dedup(spark, corpus_dir)
        rows = [
            (row.doc_id, row.text.split(), row.n_removed_sentences)
            for row in result_df.collect()
        ]
    assert sorted(rows) == expected
    assert 50 < sum(n_removed > 0 for *_, n_removed in rows) < 400
    assert_scalable_plan(result_df)


def test_handles_edge_cases_and_empty_input(odd_docs):
    count_columns = ("n_sentences", "n_removed_sentences", "n_removed_chars")
    assert_rows_equal(
        remove_repeated_spans(odd_docs).drop(*count_columns),
        [
            (n, "" if n == 2 else text, *rest, *CONFLICTING_COLUMNS)
            for n, text, *rest in EDGE_CASE_DOCUMENTS
        ],
    )
    assert_rows_equal(remove_repeated_spans(odd_docs.limit(0)), [])


def test_null_doc_id_has_lowest_priority(frame):
    text = prose(1, 40)
    cleaned_df = remove_repeated_spans(frame(TEXTS_SCHEMA, [(None, text), (5, text)]))
    assert_rows_equal(cleaned_df.select("doc_id", "text"), [(None, ""), (5, text)])
