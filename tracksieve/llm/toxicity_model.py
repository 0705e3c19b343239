"""Training and inference for a string-kernel SVM that detects toxic sentences.

Follows the multiple-instance SVM of Andrews et al. (2002): a sentence is a bag of words, scored by
its most toxic word. Labelled rows may be single sentences or whole documents. Every sentence in a
clean row is labelled clean. In a toxic row, the highest-scoring sentence is labelled toxic, as is
any other that the current model classifies as toxic. Training and relabelling alternate.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracksieve.llm.arrays import combine_hashes, concat_ranges, find_runs
from tracksieve.llm.batches import chunk_slices
from tracksieve.llm.string_kernel import KernelMachine, Landmarks
from tracksieve.llm.words import Words

# The subsequence count is cubic in word length, so long words are scored in sliding windows.
_WINDOW, _WINDOW_STEP = 16, 4
_SPACED_LETTERS_PATTERN = r"(?:^|\s)(?:\pL ){3,}\pL(?:\PL|$)"
_LETTER_GAP_PATTERN = re.compile(r"(?<=(?<!\S)\w) (?=\w(?!\w))")
_CLEAN_MARGIN = -1.0
_TOP_K_WORDS = 2
_WORD_BATCH_SIZE = 50_000
_MAX_CACHED_WORDS = 600_000

_RELABEL_ITERATIONS = 3
_MAX_HARD_EXAMPLES = 800
_MAX_WORD_WEIGHT = 10
_TOXIC_ODDS = 100
_VARIANTS, _VARIANT_WEIGHT = 6, 0.05


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts with non-letters removed, plus the sentence ID of each token."""

    words: Words
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize texts, first joining spaced-out letters such as "w o r d"."""
        texts = pc.utf8_lower(texts)
        is_spaced = pc.match_substring_regex(texts, _SPACED_LETTERS_PATTERN)
        joined = [
            _LETTER_GAP_PATTERN.sub("", text)
            for text in texts.filter(is_spaced).to_pylist()
        ]
        raw = Words.of(
            pc.replace_with_mask(texts, is_spaced, pa.array(joined, texts.type))
        )
        ends_sentence = raw.spread(pc.match_substring_regex(raw.vocabulary, "[.!?]$"))
        stripped = pc.replace_substring_regex(
            raw.vocabulary, r"\PL+", ""
        ).dictionary_encode()
        words = Words(
            stripped.dictionary, raw.spread(stripped.indices), raw.owners, raw.texts
        )
        return cls(words, np.cumsum(ends_sentence) - ends_sentence + raw.owners)


def word_margins(svm: KernelMachine, words: Sequence[str]) -> np.ndarray:
    """Return each word's decision value, taking the maximum over windows for long words."""
    margins = np.zeros(len(words))
    for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words[batch_start : batch_start + _WORD_BATCH_SIZE]
        starts = [
            range(0, max(len(word) - _WINDOW, 0) + _WINDOW_STEP, _WINDOW_STEP)
            for word in batch
        ]
        windows = [
            word[i : i + _WINDOW]
            for word, word_starts in zip(batch, starts)
            for i in word_starts
        ]
        offsets = np.cumsum([0, *map(len, starts)])[:-1]
        margins[batch_start : batch_start + len(batch)] = np.maximum.reduceat(
            svm.margins(windows), offsets
        )
    return margins


def _calibration_features(words: Words, margins: np.ndarray) -> np.ndarray:
    """Return, per text, its top-k words' total excess over the clean margin and a bias term."""
    candidates = np.flatnonzero((margins > _CLEAN_MARGIN)[words.codes])
    excess = margins[words.codes[candidates]] - _CLEAN_MARGIN
    text_ids = words.owners[candidates]
    excess = excess[np.lexsort((-excess, text_ids))]
    starts, lengths = find_runs(text_ids)
    top_k = concat_ranges(starts, np.minimum(lengths, _TOP_K_WORDS))
    totals = np.bincount(text_ids[top_k], excess[top_k], words.texts)
    return np.column_stack([totals, np.ones(words.texts)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and the logistic weights that map a text's top margins to a probability."""

    machine: KernelMachine
    calibration: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Word margins are cached across calls."""
        words = Sentences.of(texts).words
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        uncached = [word for word in vocabulary if word not in self._known]
        self._known.update(zip(uncached, word_margins(self.machine, uncached).tolist()))
        margins = np.fromiter(map(self._known.get, vocabulary), float, len(vocabulary))
        return _sigmoid(_calibration_features(words, margins) @ self.calibration)


def deduplicated_indices(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the index of the first row for each distinct label and MinHash signature.

    Without deduplication, every rare word in a repeated toxic text would appear toxic.
    """
    signatures = []
    for chunk in chunk_slices(texts):
        words = Words.of(texts[chunk])
        hashes = shingle_hashes = words.hashes()
        for lag in range(1, 8):
            is_same_text = np.roll(words.owners, lag) == words.owners
            is_same_text[:lag] = False
            shingle_hashes = combine_hashes(
                shingle_hashes, np.roll(hashes, lag) * is_same_text
            )
        is_complete = is_same_text | (np.diff(words.owners, append=-1) != 0)
        min_hashes = np.full(words.texts, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(
            min_hashes, words.owners[is_complete], shingle_hashes[is_complete]
        )
        signatures.append(min_hashes)
    keys = combine_hashes(np.concatenate(signatures), labels.astype(np.uint64))
    return np.sort(np.unique(keys, return_index=True)[1])


class _TrainingSample:
    """Tokenized labelled rows. Only those selected by ``train_mask`` are used for training."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, train_mask: np.ndarray
    ) -> None:
        self.sentences = Sentences.of(texts)
        self.words = self.sentences.words
        self._is_toxic_row = train_mask & labels
        self.vocabulary = self.words.vocabulary.to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(self.words.vocabulary).to_numpy()
        self.is_usable = (lengths > 1) & (lengths <= _WINDOW)

        pairs = np.sort(self.words.owners * (len(lengths) + 1) + self.words.codes)
        row_ids, word_ids = np.divmod(pairs[find_runs(pairs)[0]], len(lengths) + 1)
        # Per-class document frequency of each vocabulary entry.
        self.in_toxic = np.bincount(
            word_ids[self._is_toxic_row[row_ids]], minlength=len(lengths)
        )
        self.in_clean = np.bincount(
            word_ids[(train_mask & ~labels)[row_ids]], minlength=len(lengths)
        )

    def first_margins(self) -> np.ndarray:
        """Return initial margins, positive for words significantly associated with toxic rows.

        Each margin is the log-likelihood ratio of the word occurring almost only in toxic rows
        versus at the base rate, minus the log vocabulary size to correct for multiple comparisons.
        """
        base_rate = (self.in_toxic.sum() + 1) / (
            self.in_toxic.sum() + self.in_clean.sum() + 2
        )
        toxic_rate = _TOXIC_ODDS * base_rate / (_TOXIC_ODDS * base_rate + 1 - base_rate)
        log_ratios = np.log(
            [toxic_rate / base_rate, (1 - toxic_rate) / (1 - base_rate)]
        )
        return log_ratios @ [self.in_toxic, self.in_clean] - np.log1p(
            len(self.vocabulary)
        )

    def toxic_words(self, margins: np.ndarray) -> np.ndarray:
        """Relabel sentences in toxic rows and return each toxic one's top word ID, by frequency."""
        codes = self.words.codes
        text_ids = self.words.owners
        is_eligible = self.is_usable & (self.in_toxic > self.in_clean)
        positions = np.flatnonzero(self._is_toxic_row[text_ids] & is_eligible[codes])
        positions = positions[np.argsort(-margins[codes[positions]], kind="stable")]
        top_positions = positions[
            np.sort(np.unique(self.sentences.numbers[positions], return_index=True)[1])
        ]
        is_toxic = margins[codes[top_positions]] > 0
        is_toxic[np.unique(text_ids[top_positions], return_index=True)[1]] = True
        word_ids, sentence_counts = np.unique(
            codes[top_positions[is_toxic]], return_counts=True
        )
        return word_ids[np.argsort(-sentence_counts, kind="stable")]


def _select_hard_examples(word_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return word_ids[np.argsort(-scores, kind="stable")[:_MAX_HARD_EXAMPLES]]


def _fit_kernel_machine(
    sample: _TrainingSample, num_landmarks: int, cost: float
) -> tuple[KernelMachine, np.ndarray]:
    """Fit the SVM and return it with its margin for each vocabulary entry.

    Every word in a clean sentence is a constraint, but few are active, so training uses hard
    negative mining: the most frequent clean words plus those that have scored highest so far. The
    landmarks are the top toxic words and the highest-scoring hard negatives.
    """
    vocabulary = sample.vocabulary
    rng = random.Random(0)
    toxic_ids = sample.toxic_words(sample.first_margins())
    if not len(toxic_ids):
        svm = Landmarks([]).machine(np.zeros(0), _CLEAN_MARGIN)
        return svm, np.full(len(vocabulary), _CLEAN_MARGIN)

    clean_ids = np.flatnonzero((sample.in_clean > 0) & sample.is_usable)
    hard_negatives = _select_hard_examples(clean_ids, sample.in_clean[clean_ids])
    clean_landmarks = clean_ids[:0]
    prototype = Landmarks(vocabulary[toxic_ids[: num_landmarks // 2]])
    clean_scores = prototype.machine(np.ones(len(prototype.words)), 0).margins(
        vocabulary[clean_ids]
    )
    for _ in range(_RELABEL_ITERATIONS):
        top_toxic = toxic_ids[: num_landmarks // 2]
        top_clean = _select_hard_examples(clean_ids, clean_scores)
        hard_negatives = np.union1d(hard_negatives, top_clean)
        max_new_landmarks = num_landmarks // 2 // _RELABEL_ITERATIONS
        clean_landmarks = np.append(
            clean_landmarks,
            top_clean[~np.isin(top_clean, clean_landmarks)][:max_new_landmarks],
        )

        augmented_ids = top_toxic.repeat(_VARIANTS)
        variants = [
            _insert_random_char(word, rng) for word in vocabulary[augmented_ids]
        ]
        # Weight words by capped document frequency. A single toxic row is only weak evidence.
        toxic_weights = np.minimum(sample.in_toxic, _MAX_WORD_WEIGHT) - 0.9
        weights = [
            toxic_weights[toxic_ids],
            toxic_weights[augmented_ids] * _VARIANT_WEIGHT,
            np.minimum(sample.in_clean[hard_negatives], _MAX_WORD_WEIGHT),
        ]
        svm = Landmarks(vocabulary[np.append(top_toxic, clean_landmarks)]).fit_svm(
            [*vocabulary[toxic_ids], *variants, *vocabulary[hard_negatives]],
            np.repeat([1, 1, -1], list(map(len, weights))),
            cost * np.concatenate(weights),
        )
        margins = word_margins(svm, vocabulary)
        toxic_ids = sample.toxic_words(margins)
        clean_scores = margins[clean_ids]
    return svm, margins


def _insert_random_char(word: str, rng: random.Random) -> str:
    index = rng.randrange(1, len(word))
    return word[:index] + rng.choice([word[index], "_"]) + word[index:]


def calibrate(
    features: np.ndarray, labels: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit Platt scaling with a small ridge penalty, reweighting classes to their true priors."""
    class_sizes = np.where(labels, labels.sum(), (~labels).sum())
    weights = np.where(labels, toxic_share, 1 - toxic_share) * len(labels) / class_sizes
    prior = np.array([0, np.log(toxic_share / (1 - toxic_share))])
    coefficients, ridge = prior, 0.1
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge * (
            coefficients - prior
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients


def fit_and_score_holdout(
    texts: pa.Array,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
    num_landmarks: int,
    cost: float,
) -> tuple[KernelMachine, np.ndarray]:
    """Fit an SVM on the training rows and return it with the holdout's calibration features."""
    sample = _TrainingSample(texts, labels, ~holdout_mask)
    # Arrow would otherwise retain the memory used for tokenization, doubling what the fit needs.
    pa.default_memory_pool().release_unused()
    svm, margins = _fit_kernel_machine(sample, num_landmarks, cost)
    return svm, _calibration_features(sample.words, margins)[holdout_mask]
