"""Detect PII with regex patterns and a semi-Markov conditional random field (CRF).

The patterns match standard formats. The CRF covers what they miss: names, street addresses,
obfuscated email addresses, national phone numbers, and adjacent numbers that a pattern would merge
into one match. It is trained on a bounded sample, broadcast, and applied without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.batches import map_texts, sanitize_text
from tracksieve.llm.pii_examples import Example, generate_synthetic_examples
from tracksieve.llm.pii_features import (
    ANCHOR_PATTERN,
    MAX_ENTITY_TOKENS,
    find_candidates,
)
from tracksieve.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tracksieve.llm.semi_crf import Lattice, SemiCrf

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_())
    )
)

# Long lines are decoded in windows, each with a margin of context on both sides.
_WINDOW_CHARS, _MARGIN_CHARS = 2_000, 400
_DECODE_BATCH_CHARS = 50_000
_TRAIN_BATCH_SIZE = 100


@dataclass(frozen=True)
class PiiSettings:
    """Training settings: up to ``sample_lines`` corpus lines are used, plus synthetic lines."""

    sample_documents: int = 5_000
    sample_lines: int = 500
    sample_line_chars: int = 2_000
    invented_lines: int = 3_000
    epochs: int = 4


def _build_labelled_lattice(examples: Sequence[Example]) -> tuple[Lattice, np.ndarray]:
    """Return the lattice for the examples and the ground-truth label of each candidate."""
    candidates = find_candidates([line for line, _ in examples])
    token_by_start, token_by_end = (
        {
            key: token_idx
            for token_idx, key in enumerate(
                zip(candidates.line.tolist(), offsets.tolist())
            )
        }
        for offsets in (candidates.start, candidates.end)
    )
    labels = np.zeros((len(candidates.line), MAX_ENTITY_TOKENS), np.int64)
    for line_idx, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            first = token_by_start.get((line_idx, start))
            last = token_by_end.get((line_idx, end))
            if (
                first is not None
                and last is not None
                and last - first < MAX_ENTITY_TOKENS
            ):
                labels[last, last - first] = KINDS.index(kind) + 1
    return (
        candidates.lattice,
        labels[candidates.lattice.last, candidates.lattice.extent],
    )


def fit_pii_model(
    examples: Sequence[Example], epochs: int = PiiSettings.epochs
) -> SemiCrf:
    """Fit the CRF on lines with non-overlapping spans, ignoring spans that are not candidates."""
    shuffled = Random(0).sample(examples, len(examples))
    batch_starts = range(0, len(shuffled), _TRAIN_BATCH_SIZE)
    batches = [
        _build_labelled_lattice(shuffled[start : start + _TRAIN_BATCH_SIZE])
        for start in batch_starts
    ]
    return SemiCrf.fit(batches, len(KINDS), epochs)


def _is_unambiguous(line: str, spans: list[Span]) -> bool:
    """Return True if the spans don't overlap and too few digits remain to form another entity."""
    sorted_spans = sorted(spans, key=lambda span: span.start)
    gap_starts = [0, *(span.end for span in sorted_spans)]
    gaps = list(
        zip(
            gap_starts, [*(span.start for span in sorted_spans), len(line)], strict=True
        )
    )
    unmatched_text = "".join(line[start:end] for start, end in gaps)
    return (
        all(start <= end for start, end in gaps)
        and sum(map(str.isdigit, unmatched_text)) < 7
    )


def train_pii_model(
    documents: DataFrame, settings: PiiSettings = PiiSettings()
) -> SemiCrf:
    """Train the CRF with weak supervision, without manual labels.

    A sample of corpus lines is labelled by the regex patterns, and its words are used as context
    for synthetic entities. If the corpus is empty, only synthetic lines are used.
    """
    sampled_df = (
        documents.sample(
            min(1.0, settings.sample_documents / max(documents.count(), 1)), seed=0
        )
        .select(F.explode(F.split(sanitize_text(), "\n")).alias("line"))
        .filter(
            (F.length("line") <= settings.sample_line_chars)
            & F.col("line").rlike(ANCHOR_PATTERN)
        )
        .orderBy(F.xxhash64("line"))
        .limit(settings.sample_lines)
    )
    lines = sorted({row.line for row in sampled_df.collect()})
    annotated = [(line, find_pattern_spans(line)) for line in lines]
    words = [word for line in lines for word in line.split() if word.isalpha()]
    examples = [example for example in annotated if _is_unambiguous(*example)]
    examples += generate_synthetic_examples(words, settings.invented_lines)
    return fit_pii_model(examples, settings.epochs)


def _iter_window_batches(lines: Sequence[str]) -> Iterator[list[tuple[int, int, int]]]:
    """Yield size-bounded batches of (line index, window start, context start) tuples."""
    batch, batch_chars = [], 0
    for line_idx, line in enumerate(lines):
        for start in range(0, len(line), _WINDOW_CHARS):
            batch.append((line_idx, start, max(start - _MARGIN_CHARS, 0)))
            batch_chars += min(len(line) - start, _WINDOW_CHARS)
            if batch_chars >= _DECODE_BATCH_CHARS:
                yield batch
                batch, batch_chars = [], 0
    yield batch


def predict_spans(model: SemiCrf, lines: Sequence[str]) -> Iterator[tuple[int, Span]]:
    """Yield (line index, span) for each entity the CRF predicts."""
    for batch in _iter_window_batches(lines):
        candidates = find_candidates(
            [
                lines[line_idx][offset : start + _WINDOW_CHARS + _MARGIN_CHARS]
                for line_idx, start, offset in batch
            ]
        )
        for first, last, label in model.decode(candidates.lattice).tolist():
            line_idx, start, offset = batch[candidates.line[first]]
            span = Span(
                KINDS[label - 1],
                offset + int(candidates.start[first]),
                offset + int(candidates.end[last]),
            )
            if start <= span.start < start + _WINDOW_CHARS:
                yield line_idx, span


def _detect_spans(model: SemiCrf, texts: pa.Array) -> pa.Array:
    """Return the PII spans of each text.

    Entities never cross a line break and only occur in lines that contain an anchor.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    all_lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    lengths = pc.utf8_length(all_lines).to_numpy().astype(np.int64) + 1
    offsets = np.cumsum(lengths) - lengths
    offsets -= offsets[np.searchsorted(text_indices, text_indices)]
    anchored_indices = np.flatnonzero(
        pc.match_substring_regex(all_lines, ANCHOR_PATTERN)
    )
    lines = all_lines.take(anchored_indices).to_pylist()

    spans_by_text = [[] for _ in range(len(texts))]

    def add_span(line_idx: int, span: Span, by_pattern: bool) -> None:
        offset = int(offsets[anchored_indices[line_idx]])
        spans_by_text[text_indices[anchored_indices[line_idx]]].append(
            (span.kind, offset + span.start, offset + span.end, by_pattern)
        )

    covered = [bytearray(len(line)) for line in lines]
    for line_idx, line in enumerate(lines):
        for span in find_pattern_spans(line):
            covered[line_idx][span.start : span.end] = b"\1" * (span.end - span.start)
            add_span(line_idx, span, True)
    for line_idx, span in predict_spans(model, lines):
        if not all(covered[line_idx][span.start : span.end]):
            add_span(line_idx, span, False)
    for spans in spans_by_text:
        spans.sort(key=lambda span: (KINDS.index(span[0]), span))
    return pa.array(spans_by_text, _SPANS_ARROW_TYPE)


def find_personal_data(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per input row, with spans in ``KINDS`` order, then by start.

    Each span has a ``kind``, ``start`` and ``end`` in code points (end exclusive), and a
    ``by_pattern`` flag. All pattern matches are included, even if they overlap; a CRF span is added
    unless pattern matches already cover it. A null or empty text has no spans.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    spans = map_texts(
        spark,
        lambda texts: _detect_spans(broadcast_model.value, texts),
        _SPANS_SQL_TYPE,
    )
    return documents.select("doc_id", spans.alias("spans"))
