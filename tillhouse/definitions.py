"""Reference SQL definitions of the job results, run in DuckDB against the raw tables.

Each ``NAME.sql`` is stored next to its job and is written for clarity rather than scalability.
Tests validate the jobs against these definitions. A file declares its dependencies with ``-- uses: NAME, NAME``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def _files(extra_folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        file.stem: file
        for folder in (_PACKAGE_DIR, *extra_folders)
        for file in folder.rglob("*.sql")
    }


def list_definition_names(*extra_folders: Path) -> set[str]:
    """Return the names of all SQL definitions in the package and in ``extra_folders``."""
    return set(_files(extra_folders))


def sql_definition(name: str, *extra_folders: Path) -> str:
    """Build the SQL query for ``name``, including its dependencies as common table expressions."""
    files = _files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        sql = files[cte].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
