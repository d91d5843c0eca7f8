"""Plain-SQL statements of what selected jobs compute, for cross-checking.

Each ``<name>.sql`` file lies beside the module whose job it describes and
is written for DuckDB over the raw tables registered as views under their
table names. ``$name`` placeholders take the job's parameters.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def load(package: str, name: str, **params: object) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return Template(text).safe_substitute({k: str(v) for k, v in params.items()})
