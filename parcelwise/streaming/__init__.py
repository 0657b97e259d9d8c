"""Structured Streaming jobs. Reference SQL (batch statements of each stream's final result) sits beside them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
