"""Loader for the DuckDB reference `.sql` files stored alongside the queries, which tests use for expected results."""

from importlib import resources
from string import Template

# Maps each shared statement, included elsewhere as `${name}`, to the package that contains it.
SHARED_STATEMENTS = {
    "delivered_lines": "starmart.sources",
    "delivered_fields": "starmart.sources",
    "line_verdicts": "starmart.sources",
    "delivered_events": "starmart.sources",
    "delivered_songs": "starmart.sources",
    "typed_events": "starmart.operators",
    "plays": "starmart.operators",
    "listener_plays": "starmart.operators",
    "stored_song_lookup": "starmart.operators",
}


def load_sql(package: str, name: str) -> str:
    """Load `<name>.sql` from a package, inlining shared statements as subqueries."""
    template = Template(
        resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        key: f"({load_sql(SHARED_STATEMENTS[key], key)})"
        for key in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
