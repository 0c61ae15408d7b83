"""DuckDB SQL that states what some queries return, over views named like the
tables (hit_log, search_engines, suffix_rules, file_arrivals, pages). Used to
check the Spark queries; each file is named for the query it computes."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
