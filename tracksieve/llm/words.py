"""Tokenization of a chunk of texts into flat, dictionary-encoded arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class Words:
    """Tokens in order, each with a vocabulary index (``codes``) and a text index (``owners``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace: space, and control characters from tab to CR."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from pre-tokenized texts, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, codes, text_ids, len(token_lists))

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's token count, or the sum of its integer token weights if given."""
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Map each token to the value of its vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across chunks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))[
            self.codes
        ]
