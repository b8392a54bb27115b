"""DuckDB reference SQL that defines the expected results of the named queries without Spark."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load a standalone statement over the raw tables for each query with a ``.sql`` file."""
    return {
        path.stem: prepend_shared_ctes(_read(path))
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``terms.sql`` and ``upload_terms.sql`` to ``statement``."""
    ctes = ",\n".join(
        _read(_SQL_DIR / name).rstrip() for name in ("terms.sql", "upload_terms.sql")
    )
    return f"{ctes}\nSELECT * FROM (\n{statement})"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")
