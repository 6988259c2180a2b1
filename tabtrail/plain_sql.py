"""Single-node reference SQL for each query, which the tests run on DuckDB.

Statements are stored in the ``sql`` directory next to the corresponding code. A ``{{name}}``
placeholder expands to the statement with that name.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files(extra_packages: Sequence[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files in this package and ``extra_packages``."""
    roots = (_PACKAGE_DIR, *extra_packages)
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def render_sql(name: str, extra_packages: Sequence[Path] = ()) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries."""
    files = find_statement_files(extra_packages)

    def expand(name: str) -> str:
        template = files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", template
        )

    return expand(name)
