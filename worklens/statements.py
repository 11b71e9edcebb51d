"""Reference SQL for the queries, stored alongside their code as an independent cross-check.

The statements target DuckDB, read the input tables and assume the default settings. A statement can
include another as a subquery with a `${name}` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements in the package and `extra_folders`, keyed by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (PACKAGE_DIR, *extra_folders)
        for path in sorted(folder.rglob("*.sql"))
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
