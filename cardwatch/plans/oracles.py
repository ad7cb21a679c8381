"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<name>.sql`` reads the base tables by name; a ``-- needs:`` line
lists other SQL files it reads as views, which are inlined as CTEs.  The test
suite runs these in DuckDB over the same Parquet tables and compares them with
the Spark jobs.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    """Names of the jobs with reference SQL (files starting with '_' are shared helpers)."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def _needs(text: str) -> list[str]:
    m = re.search(r"^-- needs: (.+)$", text, re.M)
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def composed(name: str) -> str:
    """Standalone SQL for ``name`` with its dependencies inlined as CTEs."""
    text = _read(name)
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(text)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(_read(dep))}\n)" for dep in order)
    if re.match(r"(?i)^with\s", body):
        return f"WITH {ctes},\n" + re.sub(r"(?i)^with\s+", "", body)
    return f"WITH {ctes}\n{body}"
