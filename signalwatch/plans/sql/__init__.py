"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each ``<job>.sql`` computes its job's result directly over tables registered
under their own names; tests compare the Spark jobs with these queries.
``{features}`` expands to the rolling feature table of the job's input.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Input table of the jobs whose SQL starts from the rolling feature table.
_FEATURE_INPUT = {"latest_features": "holdout_readings"}


def reference_sql(name: str) -> str:
    """The reference query of job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{features}" in text:
        base = (_HERE / "_readings_features.sql").read_text()
        base = base.replace("{table}", _FEATURE_INPUT.get(name, "readings"))
        text = text.replace("{features}", base)
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
