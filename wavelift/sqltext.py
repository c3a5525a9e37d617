"""Reference SQL statements for validating job output against an independent engine.

The statements are stored in the ``sql`` folder next to the code they describe. They target DuckDB,
favour readability over performance, and are never run by the jobs themselves. A ``$name``
placeholder expands to the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$(\w+)")
_TABLES = "cleaned_tables"


def find_statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {file.stem: file for folder in folders for file in folder.glob("*.sql")}


def render_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Render a fully expanded statement that queries views named after the input tables."""
    files = find_statement_files(extra_folders)

    def expand_statement(statement_name: str) -> str:
        template = files[statement_name].read_text(encoding="utf-8")
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{expand_statement(match[1])})", template
        )

    return f"{expand_statement(_TABLES)}SELECT * FROM (\n{expand_statement(name)})"
