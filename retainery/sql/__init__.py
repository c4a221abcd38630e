"""Reference SQL: independent statements of what some queries return.

Each ``NAME.sql`` file is plain SQL over views named like the input tables
(``gate_players``, ``player_uploads``, ...), written without Spark so that the
Spark implementation can be checked against it with an embedded SQL engine.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Every reference statement, keyed by the query it states."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
