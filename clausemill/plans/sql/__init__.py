"""DuckDB SQL reference implementations for testing the jobs, one file per result.

Each folder is named after the corresponding job module. The queries are written for readability, not
scale. A file's first line may declare dependencies on other files, as in `-- uses: loan_exhibits`.
DuckDB's regex shorthand classes are ASCII-only and lookaround is unsupported, so the placeholders below
expand to Unicode-aware equivalents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_PLACEHOLDERS = {
    "{space}": r"[\t-\r\x{85}\p{Z}]",
    "{spaces}": r"\t-\r\x{85}\p{Z}",
    "{word}": r"\pL\pN_",
    "{start}": r"(?:^|[^\pL\pN_])",
    "{end}": r"(?:[^\pL\pN_]|$)",
    "{edges}": r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$",
}


def definitions(*extra_folders: Path) -> dict[str, str]:
    """Load the SQL files in this package and `extra_folders`, keyed by file stem, with placeholders expanded."""
    files = (
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    )
    return {
        file.stem: re.sub(
            r"\{[a-z]+\}",
            lambda match: _PLACEHOLDERS[match[0]],
            file.read_text(encoding="utf-8"),
        )
        for file in files
    }


def steps(name: str, queries: Mapping[str, str]) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order, followed by `name` itself."""
    uses = re.match(r"-- uses: (.*)", queries[name])
    dependencies = (
        step
        for dep in (uses[1].split(", ") if uses else ())
        for step in steps(dep, queries)
    )
    return list(dict.fromkeys([*dependencies, name]))


def statement(name: str, queries: Mapping[str, str]) -> str:
    """Build a self-contained statement over the input tables, with the query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{queries[step]})" for step in steps(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
