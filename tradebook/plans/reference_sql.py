"""DuckDB formulations of the jobs, used to test them.

Each ``<name>.sql`` file beside this module is the final SELECT of one job; files may
use the common table expressions of ``report_chain.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def chain_sql() -> str:
    text = (_HERE / "report_chain.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.strip()


def reference_sql(name: str) -> str:
    """Full DuckDB query for job ``name``: the shared steps plus its final SELECT.

    A file may define more common table expressions before a ``-- final`` line.
    """
    text = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    if "-- final" in text:
        extra, final = text.split("-- final", 1)
        return f"WITH {chain_sql()},\n{extra.strip().rstrip(',')}\n{final.strip()}"
    return f"WITH {chain_sql()}\n{text}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "report_chain")
