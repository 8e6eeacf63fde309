"""Count byte-level BPE tokens without materializing them.

Each word starts as a linked list with one symbol per byte. A heap yields the adjacent pair with
the lowest merge rank until none remain; the token count is the byte count minus the merge count.
No shuffle is needed, and each task keeps a bounded cache of per-word token counts.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from tokenizers import Regex
from tokenizers.normalizers import Replace

from chargemart.llm.arrays import run_offsets
from chargemart.llm.frames import select_id_and_text, sanitize_text

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BytePairCounter:
    """Token counter for a byte-level BPE vocabulary.

    ``ranks[left][right]`` is a pair's merge rank, and ``merged[rank]`` is the resulting symbol.
    """

    byte_symbols: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    word_pattern: str
    special_pattern: str

    @classmethod
    def from_file(cls, path: str) -> BytePairCounter:
        """Read a ``tokenizers`` file. Options that would change the counts raise a ValueError."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(merges):
            ranks[vocab[left]][vocab[right]] = rank
        remapped_codes = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(remapped_codes))
            for byte in range(256)
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            byte_symbols=[vocab[char] for char in byte_chars],
            ranks=ranks,
            merged=[vocab[left + right] for left, right in merges],
            word_pattern=_word_pattern(),
            special_pattern="|".join(map(regex.escape, special_tokens)) or "(?!)",
        )

    def count(self, text: Column | str) -> Column:
        """Return the token count of a text, or 0 for null. Each special token counts as one."""

        def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find_words = regex.compile(self.word_pattern).findall
            split_on_special_tokens = regex.compile(self.special_pattern).split
            get_count = _TokenCountCache(self).__getitem__

            def count_tokens(text: str) -> int:
                parts = split_on_special_tokens(text)
                return (
                    len(parts)
                    - 1
                    + sum(sum(map(get_count, find_words(part))) for part in parts)
                )

            for texts in batches:
                yield pa.array(
                    [count_tokens(text.as_py()) for text in texts], pa.int64()
                )

        return arrow_udf(count_batches, "long")(sanitize_text(text))

    def count_word(self, word: bytes) -> int:
        """Count a word's tokens in O(n log n), merging the leftmost pair first on rank ties."""
        ranks = self.ranks
        merged = self.merged
        n_bytes = len(word)
        # None marks positions removed by a merge; the trailing None is a sentinel for both ends.
        symbols = [*map(self.byte_symbols.__getitem__, word), None]
        next_pos = list(range(1, n_bytes + 2))
        prev_pos = list(range(-1, n_bytes))
        heap = [
            (rank, pos)
            for pos in range(n_bytes - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            symbol, successor = symbols[pos], next_pos[pos]
            if symbol is None or ranks[symbol].get(symbols[successor]) != rank:
                continue
            n_merges += 1
            symbol = symbols[pos] = merged[rank]
            symbols[successor] = None
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if left >= 0 and (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return n_bytes - n_merges


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each input row.

    Counts match the ``tokenizers`` library with no tokens inserted or truncated, for texts and
    words of any length. Null and empty texts have zero tokens, and ``over_limit`` is true only
    above ``limit``. Ids may be null or duplicated. Empty input produces empty output. Other
    columns are ignored.
    """
    n_tokens = BytePairCounter.from_file(tokenizer_path).count("text")
    counts = select_id_and_text(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class _TokenCountCache(dict):
    """Token count cache for short words. Cleared when full, as common words are soon recached."""

    def __init__(self, counter: BytePairCounter) -> None:
        self.count_word = counter.count_word

    def __missing__(self, word: str) -> int:
        count = self.count_word(word.encode())
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _word_pattern() -> str:
    """Build the byte-level pre-tokenization regex.

    The letter and digit classes exclude Unicode characters too new for ``tokenizers`` to support.
    """
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", all_chars)
    unassigned = "".join(
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    unknown = Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(unassigned)
    exclusion = ""
    if unknown:
        runs = run_offsets(np.array([ord(char) - i for i, char in enumerate(unknown)]))
        ranges = "".join(
            f"{unknown[start]}-{unknown[end - 1]}" for start, end in pairwise(runs)
        )
        # Check the enclosing range first so common letters skip the individual range checks.
        exclusion = f"--[[{unknown[0]}-{unknown[-1]}]&&[{ranges}]]"
    letter = rf"[\p{{L}}{exclusion}]"
    digit = rf"[\p{{N}}{exclusion}]"
    word_pattern = rf" ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+"
    return rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{word_pattern}|\s+(?!\S)|\s+"
