"""Reference SQL statements that specify each job's expected output.

A package's `sql` directory holds one DuckDB statement for each job whose result can be specified
exactly. Each is named after its job and queries the tables of a data directory. The statements
favour clarity over performance, and the tests compare every job with its statement. `{{name}}`
includes another file, usually one of the shared fragments in `starloom/sql`.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))}


def discover_sql_jobs() -> dict[str, str]:
    """Map the name of each job that has a reference statement to its package name."""
    package_dirs = {name: path.parent.parent for name, path in _files().items()}
    return {
        name: package_dir.name
        for name, package_dir in package_dirs.items()
        if package_dir != _PACKAGE_DIR
    }


def statement(name: str) -> str:
    """Return a statement's SQL with all `{{name}}` includes expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: statement(match[1]), template)
