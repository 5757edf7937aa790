"""Exact token counts for every prefix of a text, computed by dynamic programming over BPE merges.

Dropping the last token of an encoding gives the encoding of the preceding text. A prefix's count is therefore one
more than the count at the start of its last token, which can be derived from the last tokens of shorter prefixes.
Once the counts are stored, truncation and token budget queries are array lookups in Spark SQL.

Counts are not monotonic in prefix length, since a partial word often takes more tokens than the full word.
Truncating a text at the offset of its n-th token is therefore not guaranteed to give n tokens.
"""

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import eq, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    octet_length,
    transform,
    when,
)
from tokenizers.normalizers import NFC

from millrace.llm.batches import Ragged, map_column, to_python_list
from millrace.llm.columns import text_or_empty
from millrace.llm.splitting import find_chunk_starts
from millrace.llm.vocabularies import PieceCache, load_tokenizer, broadcast_vocabulary

_PAIR_CACHE_SIZE = 1 << 18


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_bytes``, ``prefix_tokens`` and ``composed_text``.

    Element ``i`` (one-based) of ``prefix_tokens`` is the token count of the first ``i`` characters under the given
    ``tokenizers`` file, without adding special tokens. If the tokenizer applies NFC normalisation and that changes
    the text, offsets refer to ``composed_text``, so truncation never separates a letter from its accent. Otherwise
    ``composed_text`` is null.

    Null or empty text yields an empty array. Texts of any length are counted in full, in linear time. Rows are
    processed independently, so null and duplicate ids pass through unchanged.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        counts, composed = _get_prefix_counter(definition.value).count(texts)
        return [counts.to_lists(), composed]

    df = docs.select(
        "doc_id",
        "text",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )
    schema = "prefix_tokens array<int>, composed_text string"
    return map_column(df, ["doc_id", "n_bytes"], text_or_empty(), count_batch, schema)


def tokens_in_prefix(n_chars: Column) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    index = least(n_chars, F.size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", index), lit(0)).cast("bigint")


def total_tokens() -> Column:
    return tokens_in_prefix(F.size("prefix_tokens"))


def longest_prefix_within(budget: Column) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, i: when(count <= budget, i + 1)
    )
    max_length = when(total_tokens() <= budget, F.size("prefix_tokens")).otherwise(
        array_max(valid_lengths)
    )
    return coalesce(max_length, lit(0)).cast("bigint")


class MergeTable:
    """Counts prefix tokens by dynamic programming for a single piece, given as a string of vocabulary symbols."""

    def __init__(self, merges: list[list[str]], end_of_word_suffix: str):
        self._word_end = end_of_word_suffix
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._origins = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        merge_inputs = (
            (part, rank)
            for pair, rank in self._ranks.items()
            for part in pair
            if part in self._origins
        )
        is_ordered = all(self._origins[part][0] < rank for part, rank in merge_inputs)
        if len(self._origins) < len(merges) or not is_ordered:
            raise ValueError(
                "each token must come from exactly one merge of earlier tokens"
            )
        self._grow = lru_cache(_PAIR_CACHE_SIZE)(self._first_merge_across)
        self._previous = "", [""], [0], []

    def prefix_counts(self, piece: str) -> list[int]:
        """Return the token count of each non-empty prefix, encoded as a complete word.

        Results for the prefix shared with the previous piece are reused, so sorted input is fastest.
        """
        try_merge, suffix = self._grow, self._word_end
        # last_tokens and inner_counts are indexed by prefix length and assume that the word continues.
        previous_piece, last_tokens, inner_counts, counts = self._previous
        n_shared = [*map(eq, piece, previous_piece), False].index(False)
        last_tokens = last_tokens[: n_shared + 1]
        inner_counts = inner_counts[: n_shared + 1]
        counts = counts[:n_shared]
        for end, symbol in enumerate(piece[n_shared:], start=n_shared + 1):
            token, start = symbol, end - 1
            while start and (merged := try_merge(last_tokens[start], token)):
                token, start = merged, end - len(merged)
            last_tokens.append(token)
            inner_counts.append(inner_counts[start] + 1)
            token, start = symbol + suffix, end - 1
            while start and (merged := try_merge(last_tokens[start], token)):
                token = merged
                start = end + len(suffix) - len(merged)
            counts.append(inner_counts[start] + 1)
        self._previous = piece, last_tokens, inner_counts, counts
        return counts

    def _first_merge_across(self, left: str, right: str) -> str:
        """Return the token that ``right`` merges into after a text ending in token ``left``, or "" if there is none.

        As that text was merged, its last token was a successively longer suffix of ``left``. Use the earliest such
        suffix whose merge with ``right`` ranks before the merge that consumed it.
        """
        merged, rank_limit = "", len(self._ranks)
        while left:
            if self._ranks.get((left, right), rank_limit) < rank_limit:
                merged = left + right
            rank_limit, left = self._origins.get(left, (0, ""))
        return merged


class PrefixCounter:
    """Counts prefix tokens for a ``tokenizers`` byte-level BPE. The library only normalises and pre-tokenizes."""

    def __init__(self, definition: bytes):
        tokenizer = load_tokenizer(definition)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        is_plain_bpe = model["type"] == "BPE" and not any(unsupported_options)
        has_token_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            not is_plain_bpe
            or has_token_flags
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError("prefix counts need a plain byte-level BPE")
        self._piece_counts = MergeTable(
            model["merges"], model["end_of_word_suffix"] or ""
        ).prefix_counts
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._composes = len(self._normalise("e\u0301")) == 1
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._cache = PieceCache(self._steps, np.int16)

    def count(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Return the token counts of each text's non-empty prefixes, and its composed (NFC) form where that differs."""
        composed = pa.array(
            [self._composed(text) for text in to_python_list(texts)], pa.string()
        )
        data = Ragged.from_arrow(composed.fill_null(texts.cast(pa.string())))
        return (
            self._cache.expand(data, find_chunk_starts(data)).running_sums(),
            composed,
        )

    def _composed(self, text: str) -> str | None:
        if not self._composes or unicodedata.is_normalized("NFC", text):
            return None
        return "".join(map(NFC().normalize_str, self._split_specials(text)))

    def _steps(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's per-character token count deltas, which are independent of the preceding chunks."""
        chunk_counts = (
            (chunk, self._chunk_counts(chunk.decode())) for chunk in sorted(chunks)
        )
        deltas = {
            chunk: array("h", list(map(sub, counts[1:], counts))).tobytes()
            for chunk, counts in chunk_counts
        }
        return [deltas[chunk] for chunk in chunks]

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Return token counts indexed by prefix length. An incomplete special token counts as ordinary text."""
        *parts, tail = self._split_specials(chunk)
        if not parts:
            return self._ordinary_counts(tail)
        counts = [0]
        for text, special_token in zip(parts[::2], parts[1::2]):
            base_count, part_counts = counts.pop(), self._ordinary_counts(
                text + special_token[:-1]
            )
            counts += [
                base_count + count
                for count in [*part_counts, part_counts[len(text)] + 1]
            ]
        base_count = counts.pop()
        return counts + [base_count + count for count in self._ordinary_counts(tail)]

    def _ordinary_counts(self, text: str) -> list[int]:
        normalised = self._normalise(text)
        counts = self._normal_counts(normalised)
        if len(normalised) == len(text) == len(text.lower()):
            return counts
        # Normalisation may drop a character after whitespace, or expand one when lowercasing.
        widths = (
            len(self._normalise(a + b)) - len(self._normalise(a))
            for a, b in zip(["", *text], text[:-1])
        )
        return [
            *(counts[length] for length in accumulate(widths, initial=0)),
            counts[-1],
        ]

    def _normal_counts(self, normalised: str) -> list[int]:
        counts, base_count, previous_start, previous_base_count = [0], 0, 0, 0
        for piece, (start, end) in self._split(normalised):
            piece_counts = self._piece_counts(piece)
            if len(piece) > end - start:
                piece_counts = [
                    piece_counts[size - 1]
                    for size in accumulate(
                        len(ch.encode()) for ch in normalised[start:end]
                    )
                ]
            counts += [base_count] * (start + 1 - len(counts))
            counts += (
                [base_count + count for count in piece_counts]
                if base_count
                else piece_counts
            )
            if not normalised[start].isalnum():
                # A truncated contraction or whitespace run splits differently, so re-split it with the previous piece.
                for prefix_end in range(start + 1, min(start + 2, end) + 1):
                    pieces = self._split(normalised[previous_start:prefix_end])
                    counts[prefix_end] = previous_base_count + sum(
                        self._piece_counts(part)[-1] for part, _ in pieces
                    )
            previous_start, previous_base_count, base_count = (
                start,
                base_count,
                base_count + piece_counts[-1],
            )
        return counts + [base_count] * (len(normalised) + 1 - len(counts))


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: bytes) -> PrefixCounter:
    """Return the worker process's shared counter, so that its cache is reused across tasks."""
    return PrefixCounter(definition)
