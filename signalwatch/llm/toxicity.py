"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

The features are the words of a text and the first letters of each word, so
that inflected and compounded insults are known by their stem. What a text has
counts, not how often: one insult in a long text weighs as much as in a short one.
"""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import Column, DataFrame, functions as F

from signalwatch.llm.arrow import decode, text_function
from signalwatch.llm.pu_learning import PresenceModel, fit_presence_model
from signalwatch.llm.sampling import sample_ids, sampled_features

WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5)
#: Features kept: insults are few, and more features fit small samples by heart.
MAX_FEATURES = 300


def features(text: bytes) -> set[int]:
    """Hashed words and word beginnings of a whole text."""
    words = set(WORD.findall(decode(text).lower()))
    stems = {word[:n] + "*" for n in STEM_LENGTHS for word in words}
    return set(map(crc32, map(str.encode, words | stems)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None,
                 max_positive: int = 4000, max_unlabelled: int = 8000) -> PresenceModel:
    """Fit on rows of ``labels (doc_id, toxic)`` with toxic 1 and on ``documents`` as unlabelled text.

    ``documents (doc_id, text)`` are the rows to learn from. ``prior`` is the
    share of toxic texts among them, estimated from ``labels`` where not given.
    At most ``max_positive`` and ``max_unlabelled`` documents are used, chosen by hashed id.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull()).join(documents.select("doc_id"), "doc_id", "left_semi")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id", F.lit(1).alias("label")).distinct()
    unlabelled = documents.select("doc_id", F.lit(0).alias("label")).distinct()
    sample = sample_ids(toxic, max_positive).unionByName(sample_ids(unlabelled, max_unlabelled))
    hashed = text_function("text", lambda: lambda text: (list(features(text)),), {"ids": "array<bigint>"})["ids"]
    label, ids, offsets = sampled_features(documents, sample, hashed)
    return fit_presence_model(label == 1, ids, offsets, prior, max_features=MAX_FEATURES)


def toxicity(model: PresenceModel, text: Column | str = "text") -> Column:
    """Probability that a whole text is toxic (null text: as an empty one)."""
    return text_function(text, lambda: lambda value: (model.score(features(value)),), {"score": "double"})["score"]
