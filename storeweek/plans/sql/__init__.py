"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``NAME.sql`` file reads views named like the input tables and returns
the same rows as the query of that name; the tests compare the two.  Files
whose name starts with ``_`` hold shared common table expressions; a line
``-- @include _name`` is replaced by that file's text.
"""

from __future__ import annotations

from importlib import resources


def _fragments() -> dict[str, str]:
    return {
        e.name[: -len(".sql")]: e.read_text(encoding="utf-8")
        for e in resources.files(__name__).iterdir()
        if e.name.endswith(".sql")
    }


def _expand(text: str, frags: dict[str, str]) -> str:
    out = []
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- @include "):
            out.append(_expand(frags[s[len("-- @include ") :].strip()], frags))
        else:
            out.append(line)
    return "\n".join(out)


def load_sql() -> dict[str, str]:
    frags = _fragments()
    return {name: _expand(text, frags) for name, text in sorted(frags.items()) if not name.startswith("_")}
