"""Synthetic test documents generated from randomly sampled syllables."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "we"],
    "bb": ["sch", "ung", "ö", "ber", "keit", "ach", "zä", "lich", "pf", "ge"],
    "cc": ["да", "не", "ко", "ст", "ры", "мо", "жу", "ли", "вя", "че"],
}

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_key",
        "finding",
        "salt",
        "key",
        "rank",
        "found",
        "verdict",
        "row",
        "node",
        "first",
    ),
    *(
        "site",
        "span",
        "line",
        "term",
        "word",
        "words",
        "position",
        "doc_no",
        "n_rows",
        "count",
    ),
    *("right_doc_id", "digest", "part", "order", "a.b", "`odd`"),
)


def prose(
    seed: object, n_words: int, lang: str = "aa", sentence_words: int = 10
) -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    starts = range(0, n_words, sentence_words)
    return " ".join(
        " ".join(words[i : i + sentence_words]).capitalize() + "." for i in starts
    )


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="site"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


# Covers nulls in every column, empty, blank and very long texts, duplicate rows and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    make_document(1, prose(1, 80)),
    make_document(1, prose(1, 80)),
    make_document(1, prose(2, 80, "bb"), "bb"),
    make_document(2, prose(1, 80), None, None),
    make_document(None, prose(3, 80)),
    make_document(None, prose(4, 80)),
    make_document(3, None),
    make_document(4, ""),
    make_document(5, " \t\r\n\n"),
    make_document(6, prose(6, 30_000)),
    make_document(7, "x" * 50_000),
    make_document(8, "12 34 \x00 \U0001f600"),
    (None,) * 5,
]
