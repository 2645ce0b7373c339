"""Heuristic labelling functions that detect prose, and a label model that estimates their accuracies."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adgauge.llm.linear import sigmoid
from adgauge.llm.text import Words, mix_hash64, offsets_to_row_ids, row_sums, runs

GOOD, ABSTAIN, BAD = 1, 0, -1
# Word fractions are unreliable for shorter texts, so all labelling functions abstain on them.
MIN_WORDS = 20
EM_STEPS = 100
# Prior pseudo-counts of correct and incorrect votes for each labelling function.
PRIOR_RIGHT, PRIOR_WRONG = 2.0, 1.0

# Byte classes. Non-ASCII bytes are treated as lowercase letters.
LOWER, UPPER, DIGIT, STOP, SHOUT, PAUSE, SYMBOL = range(7)
BYTE_CLASS = np.full(256, SYMBOL, np.uint8)
BYTE_CLASS[ord("a") : ord("z") + 1] = BYTE_CLASS[0x80:] = LOWER
BYTE_CLASS[ord("A") : ord("Z") + 1] = UPPER
BYTE_CLASS[ord("0") : ord("9") + 1] = DIGIT
BYTE_CLASS[list(b".?")] = STOP
BYTE_CLASS[list(b"!")] = SHOUT
BYTE_CLASS[list(b",;:'\"()-")] = PAUSE


class LabellingFunction(NamedTuple):
    """A rule that emits ``vote`` if the fraction of words with ``trait`` is within bounds, and abstains otherwise."""

    vote: int
    trait: str
    at_least: float = 0.0
    at_most: float = 1.0


LABELLING_FUNCTIONS = (
    LabellingFunction(GOOD, "is_ordinary", at_least=0.8),
    LabellingFunction(GOOD, "is_function_word", at_least=0.15, at_most=0.7),
    LabellingFunction(GOOD, "opens_sentence", at_least=0.03, at_most=0.35),
    LabellingFunction(BAD, "is_ordinary", at_most=0.65),
    LabellingFunction(BAD, "is_function_word", at_most=0.05),
    LabellingFunction(BAD, "has_symbol", at_least=0.3),
    LabellingFunction(BAD, "ends_without_letter", at_least=0.35),
    LabellingFunction(BAD, "is_capitals", at_least=0.5),
    LabellingFunction(BAD, "exclaims", at_least=0.3),
    LabellingFunction(BAD, "stutters", at_least=0.3),
    LabellingFunction(BAD, "is_commonest", at_least=0.3),
    LabellingFunction(BAD, "repeats_phrase", at_least=0.6),
)


class WordTraits(NamedTuple):
    """Per-word features for a block of texts: hashes, word shapes and the flags used by labelling functions."""

    offsets: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray
    flags: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "WordTraits":
        """Extract features for every word in ``texts``."""
        words = Words.of(texts)
        hashes = words.hashes()
        lengths = words.ends - words.starts
        text_ids = offsets_to_row_ids(words.offsets)
        classes = BYTE_CLASS[words.data]
        first = classes[words.starts]
        last = classes[words.ends - 1]
        second_last = classes[np.maximum(words.ends - 2, words.starts)]
        boundaries = np.column_stack([words.starts, words.ends]).ravel()
        class_bits = np.bitwise_or.reduceat(
            np.append(1 << classes, np.uint8(0)), boundaries
        )[::2]
        word_keys = mix_hash64(hashes + text_ids.astype(np.uint64))
        trigram_keys = (
            word_keys
            + 3 * _lag_within_text(word_keys, text_ids)
            + 9 * _lag_within_text(word_keys, text_ids, 2)
        )
        repeats_previous = _repeats_neighbour(word_keys)
        has_symbol = class_bits >> SYMBOL & 1 > 0
        ends_without_letter = (last > UPPER) & (second_last > UPPER)
        is_all_caps = (
            (class_bits >> UPPER & 1 > 0)
            & (class_bits >> LOWER & 1 == 0)
            & (lengths > 2)
        )
        is_ordinary = (first <= UPPER) & ~(
            has_symbol | ends_without_letter | is_all_caps | repeats_previous
        )
        flags = {
            "is_ordinary": is_ordinary,
            "is_function_word": is_ordinary & (lengths <= 3),
            "opens_sentence": is_ordinary
            & (first == UPPER)
            & _lag_within_text(last == STOP, text_ids),
            "has_symbol": has_symbol,
            "ends_without_letter": ends_without_letter,
            "is_capitals": is_all_caps,
            "exclaims": last == SHOUT,
            "stutters": repeats_previous,
            "is_commonest": _is_most_frequent(hashes, text_ids, len(texts)),
            "repeats_phrase": _is_duplicate(trigram_keys),
        }
        shapes = np.minimum(lengths, 12) // 3
        for feature in (first, second_last, last, repeats_previous, is_all_caps):
            shapes = shapes << 3 | feature
        return cls(words.offsets, hashes, shapes.astype(np.uint64), flags)

    def previous_shapes(self) -> np.ndarray:
        """Return the previous word's shape plus one for each word, reserving 0 for the start of a text."""
        return _lag_within_text(self.shapes + 1, offsets_to_row_ids(self.offsets))

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labelling function."""
        n_words = np.diff(self.offsets)
        votes = np.full((len(n_words), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
        for column, (vote, flag_name, min_fraction, max_fraction) in enumerate(
            LABELLING_FUNCTIONS
        ):
            fraction = row_sums(
                self.flags[flag_name], self.offsets, np.int32
            ) / np.maximum(n_words, 1)
            votes[
                (n_words >= MIN_WORDS)
                & (min_fraction <= fraction)
                & (fraction <= max_fraction),
                column,
            ] = vote
        return votes


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each labelling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on vote patterns weighted by ``counts``."""
        model = cls(
            _smoothed_accuracy(0, 0), np.full(votes.shape[1], _smoothed_accuracy(0, 0))
        )
        for _ in range(EM_STEPS):
            expected_good = counts * model.posterior(votes)
            expected_correct = expected_good @ (votes == GOOD) + (
                counts - expected_good
            ) @ (votes == BAD)
            # Floor accuracy at 0.5: a labelling function may be uninformative, but its vote is never inverted.
            accuracies = np.maximum(
                _smoothed_accuracy(expected_correct, counts @ (votes != ABSTAIN)), 0.5
            )
            model = cls(
                _smoothed_accuracy(expected_good.sum(), counts.sum()), accuracies
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of ``votes``."""
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def _smoothed_accuracy(
    correct: np.ndarray | float, total: np.ndarray | float
) -> np.ndarray | float:
    return (correct + PRIOR_RIGHT) / (total + PRIOR_RIGHT + PRIOR_WRONG)


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def _lag_within_text(
    values: np.ndarray, text_ids: np.ndarray, lag: int = 1
) -> np.ndarray:
    shifted = np.zeros_like(values)
    shifted[lag:] = values[:-lag] * (text_ids[lag:] == text_ids[:-lag])
    return shifted


def _repeats_neighbour(keys: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(keys), bool)
    is_repeat[runs(keys)[:-1]] = False
    return is_repeat


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return positions grouped by hash, as a ragged array.

    Packing the positions into the hashes' low bits and sorting is faster than an argsort.
    """
    bits = len(keys).bit_length()
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64), runs(packed >> bits)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    positions, offsets = _group_equal_keys(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[positions[offsets[:-1]]] = False
    return is_duplicate


def _is_most_frequent(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    positions, offsets = _group_equal_keys(
        mix_hash64(hashes + text_ids.astype(np.uint64))
    )
    counts = np.empty(len(hashes), np.int64)
    max_rank_keys = np.zeros(n_texts, np.int64)
    counts[positions] = np.repeat(np.diff(offsets), np.diff(offsets))
    # Break ties between equally frequent words by hash.
    rank_keys = counts << 24 | (hashes >> 40).astype(np.int64)
    np.maximum.at(max_rank_keys, text_ids, rank_keys)
    return rank_keys == max_rank_keys[text_ids]
