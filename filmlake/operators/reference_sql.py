"""DuckDB SQL that states what several catalogue queries return.

Each ``<name>.sql`` file beside the code of its query (in ``operators``,
``streaming`` or ``plans``) computes one query over the raw tables,
registered as views under their table names. A file may read another
query's result by its name (for example ``movies_clean``); ``reference_sql``
inlines those as common table expressions, so every returned text runs alone.
The test suite compares the Spark operators with these statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = (_PACKAGE / "operators", _PACKAGE / "streaming", _PACKAGE / "plans")


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


@cache
def _body(name: str) -> str:
    text = _files()[name].read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _deps(name: str, known: tuple[str, ...]) -> list[str]:
    body = _body(name)
    return [k for k in known if k != name and re.search(rf"\b{re.escape(k)}\b", body)]


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    known = tuple(available())
    if name not in known:
        raise KeyError(name)
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        for d in _deps(n, known):
            if d in stack:
                raise ValueError(f"cyclic SQL dependency through {d}")
            visit(d, stack + (d,))
        if n not in order:
            order.append(n)

    visit(name, (name,))
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order if n != name]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_body(name)}\n)"
