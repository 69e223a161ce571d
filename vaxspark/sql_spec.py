"""DuckDB SQL that states what each query returns, used to test the Spark plans.

Each ``<query>.sql`` file beside the operator or job it describes is one
SELECT over the landed tables, registered as views under their own names
(``dose_records``, ``state_dim``, ``admission_acts``, ``admission_stays``,
``death_records``).  Shared steps are written once as ``<name>.view.sql``
files; a statement gets, as leading common table expressions, exactly the
views it mentions (and the views those mention).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
VIEW_ORDER = ("prepared", "stays_dated", "admissions_dated", "deaths_dated", "crosstab", "results")


def _views() -> dict[str, str]:
    found = {p.name[: -len(".view.sql")]: p.read_text() for p in PACKAGE.rglob("*.view.sql")}
    return {name: found[name] for name in VIEW_ORDER}


def _mentions(text: str, name: str) -> bool:
    body = "\n".join(line.split("--", 1)[0] for line in text.splitlines())
    return re.search(rf"\b{name}\b", body) is not None


def compose(body: str, views: dict[str, str] | None = None) -> str:
    """``body`` with the views it needs prepended as common table expressions."""
    views = _views() if views is None else views
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for name, view in views.items():
            if name not in needed and _mentions(text, name):
                needed.add(name)
                frontier.append(view)
    if not needed:
        return body
    ctes = ",\n".join(f"{name} AS (\n{views[name].strip()}\n)" for name in VIEW_ORDER if name in needed)
    own = re.match(r"(?:\s|--.*\n)*(WITH(?: RECURSIVE)?)\s", body)
    if own:
        return f"{own[1]} {ctes},\n{body[own.end():]}"
    return f"WITH {ctes}\n{body}"


def statements(extra_dirs: Iterable[Path] = ()) -> dict[str, str]:
    """Query name -> composed SQL, for every ``<query>.sql`` in the package
    and in ``extra_dirs``."""
    views = _views()
    files = [p for p in PACKAGE.rglob("*.sql") if not p.name.endswith(".view.sql")]
    for folder in extra_dirs:
        files.extend(p for p in Path(folder).rglob("*.sql") if not p.name.endswith(".view.sql"))
    return {p.stem: compose(p.read_text(), views) for p in sorted(files)}
