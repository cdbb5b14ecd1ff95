"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each ``<query>.sql`` file states in plain SQL what the job of the same name
returns; the tests run it over small tables and compare it with the Spark
job.  A file may start with ``-- uses: a, b`` to put the common table
expressions ``_a.sql`` and ``_b.sql`` in front of its own.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _fragments(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [n.strip() for n in first.removeprefix("-- uses:").split(",") if n.strip()]


def load(name: str) -> str:
    """The full SQL text of one query, with its common table expressions."""
    text = (HERE / f"{name}.sql").read_text()
    parts, seen = [], set()

    def add(frag: str) -> None:
        if frag in seen:
            return
        body = (HERE / f"_{frag}.sql").read_text()
        for dep in _fragments(body):
            add(dep)
        seen.add(frag)
        parts.append("\n".join(line for line in body.splitlines()
                               if not line.startswith("-- uses:")).strip())

    for frag in _fragments(text):
        add(frag)
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- uses:")).strip()
    if not parts:
        return body
    if body.upper().startswith("WITH "):
        body = body[5:]
        return "WITH " + ",\n".join(parts) + ",\n" + body
    return "WITH " + ",\n".join(parts) + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
