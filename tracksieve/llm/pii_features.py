"""Extract candidate entity segments and their segment-level features from lines of text.

An entity has at most ``MAX_ENTITY_TOKENS`` tokens, lies within one line, and contains or closely
follows an anchor: a digit, an at sign, or a word that introduces a name or obfuscates an email
address. Tokens too far from any anchor cannot be part of an entity, so the lattice omits them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
from xxhash import xxh3_64_intdigest

from tracksieve.llm.arrays import combine_hashes, find_runs
from tracksieve.llm.pii_patterns import extract_digits, has_valid_octets, luhn_sum
from tracksieve.llm.semi_crf import NUM_FEATURE_BUCKETS, Lattice

MAX_ENTITY_TOKENS = 10

_NAME_CUES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Dear", "name")
ANCHOR_PATTERN = rf"[0-9@]|\b(?:dot|DOT|{'|'.join(_NAME_CUES)})\b"

_TOKEN_PATTERN = re.compile(r"\w+(?:[-.@+%/']\w+)*|\S")
_TOKEN_FEATURES = (
    "word",
    "shape",
    "outline",
    "digits",
    "luhn",
    "shifted_luhn",
    "octets",
    "anchor",
    "cue",
)


@dataclass(frozen=True)
class Candidates:
    """A lattice of candidate segments, with the ``line``, ``start`` and ``end`` of each token."""

    lattice: Lattice
    line: np.ndarray
    start: np.ndarray
    end: np.ndarray


@lru_cache(100_000)
def _extract_token_features(token: str) -> bytes:
    """Return the ``_TOKEN_FEATURES`` of a token as packed uint64 values.

    For example, ``Ab-123`` has the shape ``A-000`` and the outline (short shape) ``A-0``.
    """
    masked = re.sub("[0-9]", "0", token)
    digits = extract_digits(token)
    shape = re.sub(
        r"[^\W0]+", lambda letters: "A" if letters[0][0].isupper() else "a", masked
    )
    outline = (
        "a@a.a" if re.search(r"@\w[\w-]*\.\w", token) else re.sub("0+", "0", shape)
    )
    values = (
        *(
            xxh3_64_intdigest(text.encode())
            for text in (masked.lower(), shape, outline)
        ),
        len(digits),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
        has_valid_octets(token),
        bool(re.search(ANCHOR_PATTERN, token)),
        token in _NAME_CUES,
    )
    return np.array(values, np.uint64).tobytes()


def _tokenize(lines: Sequence[str]) -> SimpleNamespace:
    """Return ``line``, ``start``, ``end`` and feature arrays for the tokens near an anchor."""
    line_indices = []
    starts = []
    ends = []
    features = []
    for line_idx, text in enumerate(lines):
        tokens = list(_TOKEN_PATTERN.finditer(text))
        token_ends = [token.end() for token in tokens]
        anchors = np.searchsorted(
            token_ends, [match.end() for match in re.finditer(ANCHOR_PATTERN, text)]
        )
        window_offsets = np.arange(-MAX_ENTITY_TOKENS - 1, MAX_ENTITY_TOKENS + 3)
        nearby_indices = np.unique(
            np.clip(np.unique(anchors)[:, None] + window_offsets, 0, len(tokens) - 1)
        )
        for token_idx in nearby_indices.tolist():
            token = tokens[token_idx]
            line_indices.append(line_idx)
            starts.append(token.start())
            ends.append(token.end())
            features.append(_extract_token_features(token[0]))
    columns = (
        np.frombuffer(b"".join(features), np.uint64)
        .reshape(-1, len(_TOKEN_FEATURES))
        .T.copy()
    )
    positions = {"line": line_indices, "start": starts, "end": ends}
    return SimpleNamespace(
        **{name: np.array(values, np.int64) for name, values in positions.items()},
        **dict(zip(_TOKEN_FEATURES, columns, strict=True)),
    )


def find_candidates(lines: Sequence[str]) -> Candidates:
    """Tokenize lines and compute hashed features for every segment that could be an entity."""
    tokens = _tokenize(lines)
    positions = np.arange(len(tokens.line))
    line_starts, line_lengths = find_runs(tokens.line)
    tokens_before = positions - line_starts.repeat(line_lengths)
    tokens_after = line_lengths.repeat(line_lengths) - tokens_before - 1

    def get_neighbor(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if outside its line."""
        return np.roll(values, -offset) * (
            (tokens_before >= -offset) & (tokens_after >= offset)
        )

    no_space_before = (
        (get_neighbor(tokens.end, -1) == tokens.start) & (tokens_before > 0)
    ).astype(np.uint64)
    left_features = (
        tokens.word,
        tokens.shape,
        get_neighbor(tokens.word, -1),
        combine_hashes(get_neighbor(tokens.word, -2), get_neighbor(tokens.word, -1)),
        combine_hashes(get_neighbor(tokens.outline, -1), no_space_before),
    )
    right_features = (
        tokens.word,
        tokens.shape,
        get_neighbor(tokens.word, 1),
        get_neighbor(combine_hashes(tokens.outline, no_space_before), 1),
    )

    # Extend the segment ending at each token to the left by one token per iteration.
    shapes, outlines, digit_counts, luhn_sums, anchor_counts = np.zeros(
        (5, len(positions)), np.uint64
    )
    valid_octets = np.ones(len(positions), np.uint64)
    last_indices, extents, features = [], [], []
    for extent in range(MAX_ENTITY_TOKENS):
        first = np.maximum(positions - extent, 0)
        no_space_after = get_neighbor(no_space_before, 1)[first] * np.uint64(extent > 0)
        shapes = combine_hashes(shapes, tokens.shape[first] + no_space_after)
        outlines = combine_hashes(outlines, tokens.outline[first] + no_space_after)
        luhn_sums = luhn_sums + np.where(
            digit_counts % 2, tokens.shifted_luhn[first], tokens.luhn[first]
        )
        digit_counts = digit_counts + tokens.digits[first]
        anchor_counts = anchor_counts + tokens.anchor[first]
        valid_octets = valid_octets & tokens.octets[first]
        follows_cue = (get_neighbor(tokens.cue, -1) | get_neighbor(tokens.cue, -2))[
            first
        ]
        last = np.flatnonzero(
            (tokens_before >= extent) & (anchor_counts + follows_cue > 0)
        )
        first, outline, capped_digit_counts = (
            first[last],
            outlines[last],
            np.minimum(digit_counts[last], 21),
        )
        columns = (
            np.full(len(last), extent, np.uint64),
            shapes[last],
            outline,
            combine_hashes(outline, valid_octets[last]),
            combine_hashes(outline, left_features[3][first]),
            combine_hashes(outline, tokens.word[last]),
            combine_hashes(outline, anchor_counts[last]),
            combine_hashes(capped_digit_counts, luhn_sums[last] % 10 == 0),
            combine_hashes(shapes[last], luhn_sums[last] % 10 == 0),
            *(values[first] for values in left_features),
            *(values[last] for values in right_features),
        )
        feature_hashes = combine_hashes(
            np.column_stack(columns), np.arange(len(columns), dtype=np.uint64)
        )
        features.append((feature_hashes % NUM_FEATURE_BUCKETS).astype(np.int32))
        last_indices.append(last)
        extents.append(np.full(len(last), extent))
    segments = map(np.concatenate, (last_indices, extents, features))
    lattice = Lattice(line_lengths, MAX_ENTITY_TOKENS, *segments)
    return Candidates(lattice, tokens.line, tokens.start, tokens.end)
