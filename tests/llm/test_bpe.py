import hashlib
import random
import string
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, physical_plan, read_source_rows
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS
from tillhouse.errors import InvalidInputError
from tillhouse.llm import bpe, queries
from tillhouse.llm.vocabulary import Vocabulary, merge_long_word

EDGE_CASE_TEXTS = [
    "It's <|endoftext|> they'LL   say\n\n\n 1234567 ½ ٣",
    "a\xa0\xa0b\x85\x85c\u2028 d\x1c\x1ce\u200b\u3000\ufeff ",
    "naïve 日本語のテキスト \U0001f469\u200d\U0001f467 e\u0301\x00\x7f",
    "\u0870's \U00031350'll \U00010d4a've \U00016ac1'd \U000e0080's",
    *(char * length for char in "a= é" for length in (2, 3, 7, 128, 256, 257)),
]


@pytest.mark.parametrize("table_words", [0, 40, 10_000])
def test_token_ids_match_tiktoken_for_any_lookup_table_size(
    frame, vocabulary, tiktoken_ids, monkeypatch, table_words
):
    monkeypatch.setattr(bpe, "_WORDS_PER_SLICE", 50)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aaeethn s'\n.1é語", k=rng.randrange(60)))
        for _ in range(300)
    ]
    encoded_df = bpe.encode(
        frame("text string", EDGE_CASE_TEXTS + random_texts), vocabulary, table_words
    )
    assert_rows_equal(
        encoded_df.withColumn("decoded", vocabulary.decode(col("token_ids"))),
        [
            (text, tiktoken_ids(text), text.encode())
            for text in EDGE_CASE_TEXTS + random_texts
        ],
    )


@given(
    st.lists(
        st.text(string.ascii_lowercase[:5] + "é", min_size=1, max_size=400), min_size=30
    )
)
def test_heap_merge_matches_tiktoken(vocabulary, tiktoken_ids, words):
    for word in words:
        assert merge_long_word(word.encode(), vocabulary.ranks) == tiktoken_ids(word)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+", r"[^\s\p{L}\p{N}]+"])
def test_unicode_character_classes_match_tiktoken(frame, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matches = Vocabulary(ranks, pattern).words(col("text"))
    (words,) = frame("text string", [all_chars]).select(matches).first()
    assert not set("".join(words)) ^ set(
        encoding.decode(encoding.encode_ordinary(all_chars))
    )


def test_round_trip_digests_match_without_shuffle(spark, corpus_dir, tiktoken_ids):
    def compute_digests(text: str) -> tuple:
        ids = tiktoken_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result = queries.bpe_round_trip(spark, corpus_dir)
    docs = read_source_rows(corpus_dir, "documents")
    assert_rows_equal(
        result, [(row["doc_id"], *compute_digests(row["text"])) for row in docs]
    )
    assert "Exchange" not in physical_plan(result)
    assert len(physical_plan(result)) < 20_000


def test_decode_preserves_invalid_utf8_bytes(frame, vocabulary):
    ids_df = frame("ids array<int>", [[vocabulary.ranks[b"\xff"], 10**6, -1], [], None])
    decoded_df = ids_df.select(vocabulary.decode(col("ids")).alias("bytes"))
    assert_rows_equal(decoded_df, [(b"\xff",), (b"",), (None,)])


def test_handles_edge_case_rows(odd_docs, vocabulary, tiktoken_ids):
    assert_rows_equal(
        bpe.encode(odd_docs, vocabulary),
        [
            (*row, *CONFLICTING_COLUMNS, tiktoken_ids(row[1]))
            for row in EDGE_CASE_DOCUMENTS
        ],
    )
    assert_rows_equal(bpe.encode(odd_docs.limit(0), vocabulary), [])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(InvalidInputError, match="each of the 256 bytes"):
        Vocabulary({b"a": 0})


def test_vocabulary_rejects_out_of_range_ranks():
    with pytest.raises(InvalidInputError, match="Ranks must be below"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"ab": 2**20})
