"""DuckDB SQL that states what each job returns, over views named after the input tables.

Used by the tests to check the Spark jobs against an independent formulation. Parts that several
statements have in common stand in ``shared/``; ``{{name}}`` in a statement is such a part.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda part: statement(f"shared/{part[1]}").rstrip(), text)


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
