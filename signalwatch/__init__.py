"""signalwatch: anomaly detection over many sensor time series on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (rolling window
features, fault injection, rare-event metrics, time-ordered validation,
boosted-tree training and scoring) plus batch and Structured Streaming jobs
built from them.  A :class:`~signalwatch.spec.SeriesSpec` names the key, order,
channel and label columns of a readings table.
"""

from signalwatch.spec import (
    CANDIDATE_FEATURES,
    NOISE_FEATURES,
    REAL_FEATURES,
    SeriesSpec,
)

__all__ = ["CANDIDATE_FEATURES", "NOISE_FEATURES", "REAL_FEATURES", "SeriesSpec"]
