"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Text is pre-tokenized into word-like pieces. Each piece starts as a doubly linked list of its bytes,
and a min-heap yields the adjacent pair with the lowest merge rank. A merge makes the heap entries
of neighboring pairs stale; these are detected and skipped when popped. Encoding a piece of n bytes
therefore takes O(n log n) time, even for a single very long word.
"""

import json
import os
import re
from array import array
from heapq import heappop, heappush
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.batches import map_texts, add_package_to_worker_path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 64

# Letters and digits assigned after Unicode 16. The tokenizers library treats them as symbols,
# and token IDs must not depend on the installed version of the regex module.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479"""
_POST_UNICODE_16_CHARS = re.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
)


def _build_pretokenizer_pattern(letter: str, digit: str, space: str) -> str:
    return (
        rf"'(?:[stmd]|re|ve|ll)| ?(?:[{letter}]+|[{digit}]+|[^{space}{letter}{digit}]+)"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _low_code_point_chars(char_class: str) -> str:
    """Return the characters in ``char_class`` below the first post-Unicode 16 code point."""
    return "".join(
        regex.findall(
            char_class, "".join(map(chr, range(ord(_POST_UNICODE_16_CHARS[0]))))
        )
    )


_PRETOKENIZER_PATTERN = regex.compile(
    _build_pretokenizer_pattern(
        rf"[\p{{L}}--[{_POST_UNICODE_16_CHARS}]]",
        rf"[\p{{N}}--[{_POST_UNICODE_16_CHARS}]]",
        r"\s",
    ),
    regex.VERSION1,
)
# Fast path with identical results on text without high code points, such as Latin or Cyrillic.
_LOW_CODE_POINT_PRETOKENIZER_PATTERN = re.compile(
    _build_pretokenizer_pattern(
        _low_code_point_chars(r"\p{L}"),
        _low_code_point_chars(r"\p{N}"),
        _low_code_point_chars(r"\s"),
    )
)
_HIGH_CODE_POINT_PATTERN = re.compile(f"[{_POST_UNICODE_16_CHARS[0]}-\U0010ffff]")


class _PieceCache(dict):
    """Bounded cache of token IDs by piece. Misses are computed, but only short pieces are cached."""

    def __init__(
        self, byte_ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]
    ) -> None:
        self._byte_ids, self._merges = byte_ids, merges

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self._merge(piece)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids

    def _merge(self, piece: str) -> bytes:
        """Apply BPE merges to a piece and return its token IDs packed as uint32 values."""
        symbols: list[int | None] = [self._byte_ids[byte] for byte in piece.encode()]
        # One sentinel terminates both ends of the list, since the last element is also index -1.
        symbols.append(None)
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def push_pair(left: int, right: int) -> None:
            if merge := self._merges.get((symbols[left], symbols[right])):
                heappush(heap, (merge[0], left, merge[1]))

        for i in range(len(symbols) - 2):
            push_pair(i, i + 1)
        while heap:
            rank, left, merged_id = heappop(heap)
            right = next_idx[left]
            if self._merges.get((symbols[left], symbols[right])) != (rank, merged_id):
                continue
            symbols[left], symbols[right] = merged_id, None
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            push_pair(prev_idx[left], left)
            push_pair(left, next_idx[left])
        return array(
            "I", [symbol for symbol in symbols if symbol is not None]
        ).tobytes()


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable characters map to their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")


class Tokenizer:
    """Byte-level BPE tokenizer that also recognizes special tokens in the input text."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        special_tokens: dict[str, int],
    ) -> None:
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token_id: content.encode() for content, token_id in special_tokens.items()
        } | {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in vocabulary.items()
            if token not in special_tokens
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        ranked_merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._pieces = _PieceCache(byte_ids, ranked_merges)
        self._special = special_tokens
        special_regex = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file (default: ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``)."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config, path)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(model["vocab"], merges, special_tokens)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs without adding special tokens, truncating or padding."""
        pattern = (
            _PRETOKENIZER_PATTERN
            if _HIGH_CODE_POINT_PATTERN.search(text)
            else _LOW_CODE_POINT_PRETOKENIZER_PATTERN
        )
        packed_ids = []
        for segment in self._special_pattern.split(text):
            if segment in self._special:
                packed_ids.append(array("I", [self._special[segment]]).tobytes())
            else:
                packed_ids += map(self._pieces.__getitem__, pattern.findall(segment))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs by concatenating the token bytes and reading them as UTF-8.

        Null lists and null IDs decode to empty strings, and invalid UTF-8 becomes U+FFFD. An ID
        outside the vocabulary raises an error.
        """
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        token_bytes = self._strings.take(token_ids.flatten()).fill_null(b"")
        token_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), token_bytes
        )
        joined = pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))
        return [
            text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()
        ]


def encode_documents(
    documents_df: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text gives an empty array.

    If ``verify`` is set, decode the IDs again and raise an error if a text fails to round-trip.
    """
    spark = documents_df.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        token_ids = pa.array(
            map(broadcast_tokenizer.value.encode, texts), pa.list_(pa.int32())
        )
        if verify and broadcast_tokenizer.value.decode(token_ids) != texts:
            raise ValueError(
                "the tokenizer does not give back a text that it has encoded"
            )
        return token_ids

    return documents_df.select(
        "doc_id", map_texts(spark, encode, "array<int>").alias("token_ids")
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` with a non-null ``text``."""
    add_package_to_worker_path(encoded_df.sparkSession)
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_tokenizer.value.decode(token_ids), pa.string())

    return encoded_df.select("doc_id", decode("token_ids").alias("text"))
