"""Text quality scores learned from trusted good texts and unlabelled web text.

A text is described by its look rather than its words: which shapes its words
have and how often, how much of it repeats, and how long words, lines and
the text are. Every measure falls into a coarse step, and each step is a feature.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from signalwatch.llm.arrow import text_function
from signalwatch.llm.pu_learning import PresenceModel, fit_presence_model
from signalwatch.llm.sampling import sample_ids, sampled_features

#: Letters of either case, digits and white space each become one sign; other signs stay.
SHAPE = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 57 if 48 <= c <= 57 else 32 if c <= 32 else c
    for c in range(256)
)
#: Steps from one to the next power of two.
STEPS = 2


def _step(value: float) -> int:
    return round(STEPS * np.log2(value + 1e-4))


def features(text: bytes) -> set[int]:
    """Hashed measures of a whole text, each with the step it falls into."""
    found = [b"length %d" % _step(len(text))]
    words = text.split()
    if words:
        signs = np.frombuffer(text.translate(SHAPE), np.uint8)
        kept = np.append(True, signs[1:] != signs[:-1])
        shapes = Counter(signs[kept].tobytes().split())
        n = len(words)
        counts = Counter(words)
        lines = text.split(b"\n")
        found += [b"shape %s %d" % (shape[:12], _step(count / n)) for shape, count in shapes.items()]
        found += [b"has %s" % shape[:12] for shape in shapes]
        found += [
            b"distinct %d %d" % (_step(n) // 4, _step(len(counts) / n)),
            b"commonest %d %d" % (_step(n) // 4, _step(max(counts.values()) / n)),
            b"twice running %d" % _step(sum(map(bytes.__eq__, words, words[1:])) / n),
            b"distinct lines %d" % _step(len(set(lines)) / len(lines)),
            b"line length %d" % _step(len(text) / len(lines)),
            b"word length %d" % _step(len(text) / n),
        ]
    return set(map(crc32, found))


def fit_quality(documents: DataFrame, labels: DataFrame, prior: float | None = None,
                max_positive: int = 6000, max_unlabelled: int = 12000) -> PresenceModel:
    """Fit on rows of ``labels (doc_id, quality)`` with quality 1 and on ``documents`` as unlabelled text.

    ``documents (doc_id, text)`` are the rows to learn from. ``prior`` is the
    share of good texts among them, estimated from ``labels`` where not given.
    At most ``max_positive`` and ``max_unlabelled`` documents are used, chosen by hashed id.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull()).join(documents.select("doc_id"), "doc_id", "left_semi")
    if prior is None:
        prior = known.agg(F.avg("quality")).first()[0] or 0.0
    good = known.where("quality = 1").select("doc_id", F.lit(1).alias("label")).distinct()
    unlabelled = documents.select("doc_id", F.lit(0).alias("label")).distinct()
    sample = sample_ids(good, max_positive).unionByName(sample_ids(unlabelled, max_unlabelled))
    hashed = text_function("text", lambda: lambda text: (list(features(text)),), {"ids": "array<bigint>"})["ids"]
    label, ids, offsets = sampled_features(documents, sample, hashed)
    return fit_presence_model(label == 1, ids, offsets, prior)


def quality(model: PresenceModel, text: Column | str = "text") -> Column:
    """Probability that a whole text is of good quality (null text: as an empty one)."""
    return text_function(text, lambda: lambda value: (model.score(features(value)),), {"score": "double"})["score"]
