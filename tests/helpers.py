import contextlib
import datetime as dt
import io
import math
import re

import pandas as pd

from signalwatch.spec import READINGS_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def readings(spark, rows):
    """Readings from tuples (reading_id, device_id, seq, minute, vib, temp, label[, ingest_minute])."""
    out = []
    for r in rows:
        rid, dev, seq, minute, vib, temp, lab = r[:7]
        ingest = r[7] if len(r) > 7 else minute
        out.append((rid, dev, seq, T0 + dt.timedelta(minutes=minute), vib, temp, lab,
                    T0 + dt.timedelta(minutes=ingest)))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def norm(v, digits=6):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (float, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if v is pd.NA:
        return None
    return v


def as_rows(df, cols=None):
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    cols = cols or list(pdf.columns)
    return sorted((tuple(norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False)), key=repr)


def shuffled_columns(df) -> set[str]:
    """Names of the columns that the plan of ``df`` sends through a shuffle."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]", text.getvalue())
    return {re.sub("#.*", "", column.strip()) for line in inputs for column in line.split(",")}
