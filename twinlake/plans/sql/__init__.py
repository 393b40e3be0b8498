"""DuckDB SQL that states what a job returns, over the same tables registered as
views under their names. Each file is named for the job it describes; tests compare
the Spark job with it."""

from __future__ import annotations

from importlib.resources import files


def duckdb_statement(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
