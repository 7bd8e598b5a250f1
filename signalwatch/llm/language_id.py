"""Language identification with averaged hashed subword embeddings.

Every run of two to four bytes inside a word (with one mark for the word's
edge) is hashed to a row of an embedding table. A text is the mean of its
subwords' rows, and a linear softmax over that mean gives the languages. Both
are trained together by stochastic gradient descent. A temperature fitted on
documents kept out of training calibrates the probabilities, and the least
probable of those documents set the bound under which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from signalwatch.llm.arrow import decode, text_function
from signalwatch.llm.sampling import sample_ids, sampled_features

UNDETERMINED = "und"
BUCKETS = 1 << 14
SUBWORD_BYTES = (2, 3, 4)
#: Letters stay, everything else becomes the mark of a word's edge.
LETTERS = np.array([c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint32)


def subwords(text: bytes) -> np.ndarray:
    """Buckets of a whole text's subwords, one for each occurrence."""
    signs = LETTERS[np.frombuffer(b" %s " % decode(text).lower().encode(), np.uint8)]
    found = []
    for n in SUBWORD_BYTES:
        count = len(signs) - n + 1
        if count < 1:
            continue
        key, inside = signs[:count], np.ones(count, bool)
        for i in range(1, n):
            key = key * np.uint32(0x01000193) ^ signs[i:i + count]
            if i < n - 1:
                inside &= signs[i:i + count] != 0
        if n == 2:
            inside = (signs[:count] != 0) | (signs[1:] != 0)
        found.append((key * np.uint32(0x9E3779B1) >> np.uint32(18))[inside])
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, what each bucket adds to every language's logit, and what was calibrated."""

    languages: tuple[str, ...]
    table: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, its probability, and whether the prediction is accepted."""
        buckets = subwords(text)
        if not self.languages or not len(buckets) or not any(map(str.isalpha, decode(text))):
            return UNDETERMINED, 0.0, False
        shares = probabilities(self.table[buckets].mean(axis=0) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(shares[best] >= self.least_score)


def probabilities(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def train(label: np.ndarray, n_classes: int, buckets: np.ndarray, counts: np.ndarray, offsets: np.ndarray,
          size: int = 16, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Embeddings and softmax by gradient steps of one document each.

    ``buckets`` and ``counts`` hold each document's subwords from ``offsets`` on. Returns the
    product of embeddings and softmax weights, which is all that scoring needs. It is
    zero for subwords that no document has, so that foreign text looks like no language.
    """
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 1 / size, (BUCKETS, size))
    weights = np.zeros((size, n_classes))
    steps, step = epochs * len(label), 0
    for _ in range(epochs):
        for row in random.permutation(len(label)):
            at = slice(offsets[row], offsets[row + 1])
            step += 1
            if at.start == at.stop:
                continue
            share = counts[at] / float(counts[at].sum(dtype=np.int64))
            rows = embeddings[buckets[at]]
            mean = share @ rows
            slope = probabilities(mean @ weights)
            slope[label[row]] -= 1
            slope *= rate * (1 - step / (steps + 1))
            embeddings[buckets[at]] = rows - np.outer(share * len(share) ** 0.5, weights @ slope)
            weights -= np.outer(mean, slope) * size
    embeddings[np.setdiff1d(np.arange(BUCKETS), buckets)] = 0
    return embeddings @ weights


def fit_language_model(documents: DataFrame, per_language: int = 1000, rejected: float = 0.001) -> LanguageModel:
    """Fit on the rows of ``documents (doc_id, text, lang)`` whose language is known.

    At most ``per_language`` documents of each language are used, chosen by
    hashed id; every fifth of them calibrates. ``rejected`` is the share of
    documents predicted as labelled that the bound for rejection may cost, and the
    bound never exceeds 0.5. Without labelled rows every text is ``und``.
    """
    known = documents.where(F.col("lang").isNotNull())
    sample = sample_ids(known.select("doc_id", F.col("lang").alias("label")), per_language)

    def pack(text: bytes) -> tuple:
        buckets, counts = np.unique(subwords(text), return_counts=True)
        return ((buckets.astype(np.int64) << 32) + counts,)

    packed = text_function("text", lambda: pack, {"ids": "array<bigint>"})["ids"]
    lang, ids, offsets = sampled_features(documents, sample, packed)
    buckets, counts = (ids >> 32).astype(np.uint16), ids.astype(np.uint32)
    del ids
    languages, label = np.unique(lang.astype(str), return_inverse=True)
    if not len(languages):
        return LanguageModel((), np.zeros((BUCKETS, 0)), 1.0, 0.5)
    held = np.arange(len(label)) % 5 == 0
    lengths = np.diff(offsets)
    fitted = np.repeat(~held, lengths)
    table = train(label[~held], len(languages), buckets[fitted], counts[fitted], np.append(0, np.cumsum(lengths[~held])))
    logits, truth = [], []
    for row in np.flatnonzero(held & (lengths > 0)):
        own = slice(offsets[row], offsets[row + 1])
        count = counts[own].astype(float)
        logits.append((count / count.sum()) @ table[buckets[own]])
        truth.append(label[row])
    if not logits:
        return LanguageModel(tuple(languages), table.astype(np.float32), 1.0, 0.0)
    logits, at = np.array(logits), (np.arange(len(truth)), np.array(truth))
    losses = {t: -np.log(probabilities(logits / t)[at] + 1e-12).mean() for t in np.geomspace(1, 20, 31)}
    temperature = float(min(losses, key=losses.get))
    shares = probabilities(logits / temperature)
    # A wrong label has next to no probability and would let every text pass.
    right = shares.argmax(axis=1) == at[1]
    least = float(min(0.5, np.quantile(shares[at][right], rejected))) if right.any() else 0.5
    return LanguageModel(tuple(languages.tolist()), table.astype(np.float32), temperature, least)


def language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Struct ``(lang_pred string, score double, accepted boolean)`` of each whole text.

    A null text, or one without letters, is ``und`` with score 0 and isn't accepted.
    """
    return text_function(text, lambda: model.predict, {"lang_pred": "string", "score": "double", "accepted": "boolean"})
