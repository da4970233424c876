"""Helpers that build DuckDB SQL text for the expected-result queries kept beside each job."""

from __future__ import annotations

from collections.abc import Sequence


def with_ctes(ctes: Sequence[str], select: str) -> str:
    """``WITH cte1, cte2, ... select``; each element of ``ctes`` may hold several comma-joined CTEs."""
    body = ",\n".join(c.strip().rstrip(",") for c in ctes if c.strip())
    return f"WITH {body}\n{select.strip()}"


def _index(expr: str, cap: int) -> str:
    m = f"(datediff('day', DATE '1970-01-01', {expr}) + 3)"
    return f"(5 * CAST(floor({m} / 7.0) AS BIGINT) + least(((({m}) % 7) + 7) % 7, {cap}))"


def _from_index(k: str) -> str:
    return (f"(DATE '1970-01-01' + CAST(7 * CAST(floor(({k}) / 5.0) AS BIGINT) + (((({k}) % 5) + 5) % 5) - 3 AS INTEGER))")


def add_business_days_sql(expr: str, n: int) -> str:
    """SQL for a date shifted by ``n`` weekdays (weekends roll forward for n <= 0, back for n > 0)."""
    cap = 5 if n <= 0 else 4
    return _from_index(f"{_index(expr, cap)} + ({n})")


def next_business_day_sql(expr: str) -> str:
    return _from_index(_index(expr, 5))
