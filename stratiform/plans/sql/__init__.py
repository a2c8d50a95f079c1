"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file ``<job>.sql`` is one query over the deployment's tables, registered
as views under their names. They serve as independent checks of the Spark
jobs of the same name.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
