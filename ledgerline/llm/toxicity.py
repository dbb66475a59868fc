"""Telling toxic text from harmless text by the likelihood ratio of two models.

Both are interpolated Kneser-Ney models of word pairs, one of text known to be
toxic and one of text known to be good. A text is as toxic as its worst stretch
of STRETCH words, so a few insults in a long, fluent text are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC, blocks, mix, word_hashes

STRETCH = 5
DISCOUNT = 0.75
# Texts that must hold a pair, and words that must precede a toxic word, to count
# as evidence. A few copies of one text would pass for evidence otherwise.
LEAST = 6
_START = np.uint64(0x57A7757A7757A775)  # stands before the first word of a text


def _histories(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word before each word of a text."""
    before = np.concatenate([[_START], words[:-1]]).astype(np.uint64)[: len(words)]
    before[bounds[:-1][bounds[:-1] < bounds[1:]]] = _START
    return before


def _pair(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(history * np.uint64(31) + word)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of the column ``text`` and how many texts hold each."""
    for batch in batches:
        for first, last in blocks(batch.column("text")):
            words, bounds = word_hashes(batch.column("text").slice(first, last - first), ALPHANUMERIC)
            owner = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(bounds))
            once = np.unique(np.stack([owner, _histories(words, bounds), words]), axis=1)[1:]
            pairs, n = np.unique(once, axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(p.view(np.int64)) for p in pairs), pa.array(n)], ["history", "word", "n"])


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class PairModel:
    """Sorted words, histories and pairs with their shares of probability."""

    words: np.ndarray
    word_shares: np.ndarray
    unseen: float
    histories: np.ndarray
    left_over: np.ndarray
    pairs: np.ndarray
    pair_shares: np.ndarray

    @classmethod
    def of_counts(cls, history: np.ndarray, word: np.ndarray, n: np.ndarray, base: PairModel | None = None) -> PairModel:
        """Pairs of fewer than LEAST texts are left to the shorter history. With
        ``base``, so are words after few others left to the words of ``base``."""
        histories, place = np.unique(history, return_inverse=True)
        total = np.bincount(place, n, len(histories))
        kept = np.where(n >= LEAST, n - DISCOUNT, 0)
        words, predecessors = np.unique(word, return_counts=True)
        shares = (predecessors - DISCOUNT) / max(len(n), 1)
        if base is None:
            unseen = (1 - shares.sum()) / (len(words) + 1)
            shares = shares + unseen
        else:
            words, shares = words[predecessors >= LEAST], shares[predecessors >= LEAST]
            others = 1 - _look_up(base.words, base.word_shares, words, base.unseen).sum()
            scale = (1 - shares.sum()) / others
            every = np.union1d(words, base.words)
            rest = scale * _look_up(base.words, base.word_shares, every, base.unseen)
            shares = np.where(np.isin(every, words), _look_up(words, shares, every, 0.0), rest)
            words, unseen = every, scale * base.unseen
        pairs = _pair(history, word)
        order = np.argsort(pairs)
        order = order[n[order] >= LEAST]
        return cls(
            words, shares, unseen, histories, 1 - np.bincount(place, kept, len(histories)) / total,
            pairs[order], (kept / total[place])[order],
        )

    def weigh(self, history: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word after its history."""
        lower = _look_up(self.words, self.word_shares, word, self.unseen)
        left_over = _look_up(self.histories, self.left_over, history, 1.0)
        return np.log(_look_up(self.pairs, self.pair_shares, _pair(history, word), 0.0) + left_over * lower)


def pair_model(texts: DataFrame, base: PairModel | None = None) -> PairModel:
    """The model of a ``text`` column, few enough texts for one task to hold."""
    counted = (
        texts.select("text")
        .mapInArrow(count_pairs, "history long, word long, n long")
        .groupBy("history", "word")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    history, word, n = (counted.column(c).to_numpy() for c in ("history", "word", "n"))
    return PairModel.of_counts(history.view(np.uint64), word.view(np.uint64), n, base)


def worst_stretch(toxic: PairModel, good: PairModel, texts: pa.Array) -> np.ndarray:
    """Per text the highest log-likelihood ratio of a stretch; 0 without words."""
    words, bounds = word_hashes(texts, ALPHANUMERIC)
    worst = np.zeros(len(texts))
    if len(words):
        history = _histories(words, bounds)
        sums = np.concatenate([[0.0], np.cumsum(toxic.weigh(history, words) - good.weigh(history, words))])
        size = np.diff(bounds)
        end = np.minimum(np.arange(len(words)) + STRETCH, np.repeat(bounds[1:], size))
        worst[size > 0] = np.maximum.reduceat(sums[end] - sums[:-1], bounds[:-1][size > 0])
    return worst
