"""DuckDB SQL that states what a report returns, one file per report.

The statements read views named after the tables (``game_schedule``,
``scoreboard_feed``, ``teams``, ``conferences``) and serve as independent
checks of the Spark reports in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_for(names: list[str] | None = None) -> dict[str, str]:
    """The SQL text of every report that has a ``<name>.sql`` file here."""
    files = sorted(_HERE.glob("*.sql"))
    out = {f.stem: f.read_text() for f in files}
    return out if names is None else {n: out[n] for n in names if n in out}
