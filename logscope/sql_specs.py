"""Reference SQL implementations of the queries, in DuckDB's dialect, used for testing.

Each package keeps its specs in a `sql` directory. They are written for clarity, not scale. A spec
declares its dependencies from `sql/shared`, with optional aliases for later CTEs to reference:

    -- uses: archived_entries AS entries, gaps
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


def load_specs(root: Path = _PACKAGE) -> dict[str, str]:
    """Load each `<package>/sql/<query>.sql` under `root` with its dependencies, by query name."""
    return {
        name: prepend_dependencies(sql, root)
        for name, sql in _read_sql_files(root, "*/sql").items()
    }


def prepend_dependencies(statement: str, root: Path = _PACKAGE) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    shared_sql = _read_sql_files(_PACKAGE, "*/sql/shared") | _read_sql_files(
        root, "*/sql/shared"
    )
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for declaration in _USES_PATTERN.findall(sql):
            for name, _, alias in (
                dependency.partition(" AS ") for dependency in declaration.split(", ")
            ):
                collect_dependencies(shared_sql[name])
                ctes.setdefault(alias or name, shared_sql[name])

    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _read_sql_files(root: Path, dir_pattern: str) -> dict[str, str]:
    paths = sorted(root.glob(f"{dir_pattern}/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
