"""Reference DuckDB queries over the input tables that define each job's output with its defaults.

Each file is named after its job or the intermediate result it computes. The queries favour clear
correctness over performance; the tests compare job output against them.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Return the SQL for ``name``, expanding each ``{{other}}`` reference into a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
