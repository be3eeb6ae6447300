"""Reference SQL for the saved queries, in the DuckDB dialect."""

from importlib import resources
from string import Template


def load_sql(name: str, package: str = __package__) -> str:
    """Load a package's `sql/<name>.sql`, which queries views named after the input tables.

    Each `${other}` placeholder expands to `other.sql` from that package, falling back to this one.
    """
    path = resources.files(package) / "sql" / f"{name}.sql"
    if not path.is_file():
        path = resources.files(__package__) / "sql" / f"{name}.sql"
    template = Template(path.read_text(encoding="utf-8"))
    fragments = {
        identifier: load_sql(identifier, package)
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
