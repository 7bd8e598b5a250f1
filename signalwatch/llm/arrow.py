"""Column functions over whole texts, run in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

#: Bytes of text whose results a task holds at a time; a longer text is still handled whole.
PORTION = 1 << 21


def portions(texts: pa.Array) -> Iterator[slice]:
    """Successive rows of a batch, cut where another ``PORTION`` bytes of text begin."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(bounds, bounds[1:]))


def text_function(column: Column | str, make: Callable[[], Callable[[bytes], tuple]], kinds: dict[str, str]) -> Column:
    """A struct column that ``make()``'s function computes from each text.

    ``make`` runs once per task, so that a task builds its caches and lookup
    tables only once; the function it returns gets one whole text as UTF-8
    bytes (null: empty) and returns the struct's values in the order of
    ``kinds``, a mapping of field name to SQL type.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    types = {"string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "int": pa.int32(), "bigint": pa.int64(),
             "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
             "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary())}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch, rows in ((b, r) for b in batches for r in portions(b)):
            found = [function(value.as_buffer().to_pybytes() if value.is_valid else b"") for value in batch[rows]]
            columns = list(zip(*found)) or [[] for _ in kinds]
            yield pa.StructArray.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds.values())], list(kinds))

    source = F.col(column) if isinstance(column, str) else column
    return F.arrow_udf(run, schema)(source.cast("binary"))


def decode(text: bytes) -> str:
    """UTF-8 bytes as a string; bytes that aren't valid become U+FFFD."""
    return text.decode("utf-8", "replace")
