"""Stored versions of a model, one of which is active.

Versions are written once and never changed. Which one is active is the last entry of a
log: an entry is a file that appears in one step, so a promotion that stops half way
leaves the version before it active, and an earlier one is restored by a new entry.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "entry bigint, version int"
