"""Loading and joining the DuckDB reference SQL kept beside the jobs."""

from __future__ import annotations

from importlib import resources


def fragment(package: str, name: str) -> str:
    """The text of `<name>.sql` in `package`, without its comment lines."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_ctes(ctes: list[str], select: str) -> str:
    """`WITH <ctes> <select>`: lists of common table expressions, then the final query."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select
