"""DuckDB SQL that states what each job returns, used to test the jobs.

Each ``.sql`` file in ``cardwatch/sql`` is named after the job it checks and
runs over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

#: Jobs that reach the result of another job in a different way.
SAME_RESULT = {"stream_replay": "replay_all_batches", "restart_after_failure": "replay_all_batches"}


def sql(name: str) -> str:
    """The SQL text of one job."""
    return resources.files("cardwatch.sql").joinpath(f"{SAME_RESULT.get(name, name)}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every job's SQL, by job name."""
    folder = resources.files("cardwatch.sql")
    own = {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
    return own | {name: own[other] for name, other in SAME_RESULT.items()}
