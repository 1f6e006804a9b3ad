"""A byte-level BPE vocabulary, with merging and decoding implemented as column expressions."""

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, product
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
)

from tillhouse.errors import InvalidInputError
from tillhouse.llm.expressions import bind, large_literal

# Matches contractions, letter, digit or symbol runs with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added in Unicode 14 to 16, which Java 17 treats as unassigned.
_RECENT_CODE_POINTS = {
    r"\p{L}": """
        0870-0887 0889-088E 08B5 08C8-08C9 0C5D 0CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF
        A7C0-A7C1 A7CB-A7CD A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592
        10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 105C0-105F3 10780-10785
        10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075
        1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF
        11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA
        16100-1611D 16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122
        1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0
        1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D
        31350-323AF
    """,
    r"\p{N}": """
        10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79
        1CCF0-1CCF9 1D2C0-1D2D3 1E4F0-1E4F9 1E5F1-1E5FA
    """,
}

_RANK_BUCKETS = 65_521
_ID_BITS = 20
_NO_ID = 2**_ID_BITS - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their ranks. A rank is both the token's id and its merge order."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InvalidInputError(
                "A byte-level vocabulary must rank each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _NO_ID:
            raise InvalidInputError(f"Ranks must be below {_NO_ID}")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Only the driver reads it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def words(self, text: Column) -> Column:
        """Pre-tokenize by `pattern` with Unicode 16 letters and numbers. Null yields no words."""
        pattern = self.pattern
        for category, code_points in _RECENT_CODE_POINTS.items():
            extra_ranges = "".join(re.sub(r"\w+", r"\\x{\g<0>}", code_points).split())
            # Java checks ranges sequentially, so only test them for unassigned characters.
            pattern = pattern.replace(
                category, rf"[{category}[\p{{Cn}}&&[{extra_ranges}]]]"
            )
        return regexp_extract_all(coalesce(text, lit("")), lit(f"(?U){pattern}"), 0)

    def rank_map(self) -> Column:
        """Build the literal that `merge_word` uses to look up the merge rank of a pair of ids.

        Spark map lookups are linear scans, so this is a perfect hash table in one flat array. It
        starts with one header per bucket, holding the bucket's offset and a slot count that avoids
        collisions. A slot packs the pair in its high bits and the rank in its low bits. Between
        headers and slots are the fold's initial entries: one per byte, then one per byte pair.
        """
        buckets = defaultdict(dict)
        for token, rank in self.ranks.items():
            for split_at in range(1, len(token)):
                if token[:split_at] in self.ranks and token[split_at:] in self.ranks:
                    pair = (
                        self.ranks[token[:split_at]] << _ID_BITS
                        | self.ranks[token[split_at:]]
                    )
                    buckets[pair % _RANK_BUCKETS][pair] = rank
        byte_tokens = [bytes([byte]) for byte in range(256)]
        entries = [_NO_ID << _ID_BITS | self.ranks[token] for token in byte_tokens]
        for left, right in product(byte_tokens, byte_tokens):
            entries.append(
                self.ranks.get(left + right, _NO_ID) << _ID_BITS | self.ranks[left]
            )
        empty_bucket = (_RANK_BUCKETS + len(entries)) << _ID_BITS | 1
        table = [empty_bucket] * _RANK_BUCKETS + entries + [_NO_ID]
        for bucket, ranks in buckets.items():
            size = next(
                n
                for n in count(len(ranks))
                if len({p % n for p in ranks}) == len(ranks)
            )
            slots = {
                pair % size: pair << _ID_BITS | rank for pair, rank in ranks.items()
            }
            table[bucket] = len(table) << _ID_BITS | size
            table += [slots.get(slot, _NO_ID) for slot in range(size)]
        return large_literal(table, "array<long>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null, and unknown ids are skipped."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return concat_pieces(ids, tokens)


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the `pieces` at the indices in `ids`."""
    # Only strings can be concatenated in linear time, and the casts preserve the bytes.
    table = large_literal([*pieces], "array<string>")
    return array_join(transform(ids, lambda index: get(table, index)), "").cast(
        "binary"
    )


def merge_word(word: Column, rank_map: Column) -> Column:
    """Encode a non-empty word as token ids by folding BPE merges over its bytes.

    Each step merges the leftmost adjacent pair with the lowest rank. The state is a leading null
    followed by one packed entry per token: its id in the low bits, and the rank of merging it with
    the next token in the high bits. The minimum entry therefore identifies the next merge, and each
    step looks up only the two ranks that it changes.
    """
    n_bytes = octet_length(word)
    boundaries = array_repeat(lit(0), n_bytes - 1)

    def pack_entry(token_id: Column, next_id: Column) -> Column:
        def lookup_rank(pair: Column) -> Column:
            header = get(rank_map, (pair % _RANK_BUCKETS).cast("int"))
            slot = shiftright(header, _ID_BITS) + pair % header.bitwiseAND(_NO_ID)
            # If the slot holds a different pair, the XOR leaves high bits set, which yields _NO_ID.
            rank = get(rank_map, slot.cast("int")).bitwiseXOR(shiftleft(pair, _ID_BITS))
            return shiftleft(least(rank, lit(_NO_ID)), _ID_BITS)

        pair = shiftleft(token_id, _ID_BITS).bitwiseOR(coalesce(next_id, lit(_NO_ID)))
        return bind(pair, lookup_rank).bitwiseOR(token_id)

    def merge_step(entries: Column, _: Column) -> Column:
        def merge_at(pos: Column) -> Column:
            merged_id = shiftright(element_at(entries, pos), _ID_BITS)
            prev_id, next_id = (
                get(entries, pos + n).bitwiseAND(_NO_ID) for n in (-2, 1)
            )
            return concat(
                F.slice(entries, 1, pos - 2),
                array(pack_entry(prev_id, merged_id), pack_entry(merged_id, next_id)),
                F.slice(entries, pos + 2, F.size(entries)),
            )

        min_entry = array_min(entries)
        merged = bind(array_position(entries, min_entry).cast("int"), merge_at)
        return when(min_entry < _NO_ID << _ID_BITS, merged).otherwise(entries)

    def init_state(latin1_word: Column) -> Column:
        def byte_at(pos: Column | int) -> Column:
            return F.ascii(substring(latin1_word, pos, 1))

        def lookup_entry(_: Column, index: Column) -> Column:
            byte_pair = shiftleft(byte_at(index + 1), 8).bitwiseOR(byte_at(index + 2))
            return get(rank_map, byte_pair + (_RANK_BUCKETS + 256))

        last_entry = get(rank_map, byte_at(-1) + _RANK_BUCKETS)
        return concat(
            array(lit(None)), transform(boundaries, lookup_entry), array(last_entry)
        )

    initial_state = bind(F.decode(word.cast("binary"), "ISO-8859-1"), init_state)
    final_state = aggregate(boundaries, initial_state, merge_step)
    return transform(
        F.slice(final_state, 2, n_bytes), lambda x: x.bitwiseAND(_NO_ID).cast("int")
    )


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the same ids as `merge_word`, using a heap to avoid quadratic time on long words."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if word[start:end] in ranks:
                heapq.heappush(
                    merge_heap, (ranks[word[start:end]], start, boundary, end)
                )

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
