import pytest

from tests.helpers import assert_rows_equal, read_source_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    prose,
)
from tillhouse.llm import queries
from tillhouse.llm.languages import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)

LABELLED_SCHEMA = "text string, lang string"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(frame):
    rows = [(prose(n, 300, lang), lang) for lang in SYLLABLES for n in range(100, 105)]
    return fit_language_model(
        frame(LABELLED_SCHEMA, [*rows, (None, "xx"), ("", "yy"), ("word", None)])
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_source_rows(corpus_dir, "documents")
    }
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_detects_languages_and_proportions_in_mixed_text(frame, model):
    word_counts = [
        {"bb": 400},
        {"aa": 100, "bb": 300},
        {"aa": 2000, "cc": 300, "bb": 100},
    ]
    segments = [
        {lang: prose(n, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    docs = frame(
        TEXTS_SCHEMA,
        [(n, " ".join(texts.values())) for n, texts in enumerate(segments)],
    )
    for row, texts in zip(
        identify_languages(docs, model).orderBy("doc_id").collect(), segments
    ):
        proportions = {
            lang: len(text.encode()) / len(row.text.encode())
            for lang, text in texts.items()
        }
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert (
            row.lang_pred
            == row.mixture[0].lang
            == max(proportions, key=proportions.get)
        )
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_mixture_can_include_all_trained_languages(frame):
    def generate_text(first_letter: str, seed: int) -> str:
        # Build synthetic languages by mapping the same syllables to different alphabets.
        char_map = {ord("a") + n: ord(first_letter) + n for n in range(26)}
        return prose(seed, 300).lower().translate(char_map)

    alphabets = "αаաאب"
    trained_model = fit_language_model(
        frame(LABELLED_SCHEMA, [(generate_text(a, 1), a) for a in alphabets])
    )
    docs = frame(
        TEXTS_SCHEMA,
        [(n, " ".join(generate_text(a, 2) for a in alphabets[:n])) for n in (1, 4, 5)],
    )
    for row in identify_languages(docs, trained_model).collect():
        proportions = dict.fromkeys(alphabets[: row.doc_id], 1 / row.doc_id)
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)


def test_ignores_short_foreign_passage_unless_penalty_is_zero(frame, model):
    docs = frame(
        "text string", [f"{prose(1, 200)} {prose(2, 8, 'cc')} {prose(3, 200)}"]
    )
    assert dict(identify_languages(docs, model).first().mixture) == pytest.approx(
        {"aa": 1}
    )
    assert len(identify_languages(docs, model, penalty=0).first().mixture) == 2


def test_breaks_ties_alphabetically(frame):
    tied_model = fit_language_model(
        frame(LABELLED_SCHEMA, [("same words", "zz"), ("same words", "yy")])
    )
    predictions_df = identify_languages(frame("text string", ["same"]), tied_model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("yy", 0.5)])


def test_drops_texts_without_majority_language_or_letters(frame, model, cluttered):
    mixed_text = " ".join(
        prose(1, n, lang) for lang, n in (("aa", 180), ("bb", 130), ("cc", 100))
    )
    texts = [prose(1, 9), mixed_text, "1 + 1", None]
    docs = frame("text string, score int", [(text, 7) for text in texts])
    assert_rows_equal(
        drop_unidentified(cluttered(docs), model),
        [(prose(1, 9), 7, *CONFLICTING_COLUMNS)],
    )


def test_handles_edge_case_rows(odd_docs):
    trained_model = fit_language_model(odd_docs)
    assert trained_model.languages == ["aa", "bb"]
    predictions_df = identify_languages(odd_docs, trained_model)
    assert_rows_equal(
        predictions_df.drop("lang_pred", "score", "mixture"),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS],
    )
    for row in predictions_df.collect():
        assert row.lang_pred in (
            trained_model.languages if has_letter(row.text) else ["und"]
        )
        assert 0 < row.score <= 1 if has_letter(row.text) else row.score == 0
    assert_rows_equal(identify_languages(odd_docs.limit(0), trained_model), [])


def test_handles_empty_training_set(odd_docs):
    empty_model = fit_language_model(odd_docs.limit(0))
    assert_rows_equal(
        identify_languages(odd_docs, empty_model).select("lang_pred").distinct(),
        [("und",)],
    )
    n_with_letters = sum(has_letter(text) for _, text, *_ in EDGE_CASE_DOCUMENTS)
    assert drop_unidentified(odd_docs, empty_model).count() == n_with_letters
