"""SQL statements (DuckDB dialect) of what some jobs return.

Each statement reads the tables as views named ``ip_blocks``, ``geo_places``
and ``ip_lookups`` and uses plain range joins, sharing no strategy with the
Spark jobs; the tests run both and compare the rows.  ``{quad}`` and
``{octet}`` are filled in from the address grammar.
"""

from __future__ import annotations

from pathlib import Path

from ..functions.address import DOTTED_QUAD

_HERE = Path(__file__).parent / "sql"


def _fill(text: str) -> str:
    return text.replace("{quad}", DOTTED_QUAD.replace("(?:", "("))


def lookup_answers_sql(locale: str = "de") -> str:
    """Every lookup row with its answer columns, as one statement."""
    return _fill((_HERE / "_lookup_answers.sql").read_text().replace("{locale}", locale))


def expected_sql(name: str) -> str:
    """The statement of job ``name``, with shared parts filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{answers}" in text:
        text = text.replace("{answers}", _strip_comments(lookup_answers_sql("de")))
    if "{answers_en}" in text:
        text = text.replace("{answers_en}", _strip_comments(lookup_answers_sql("en")))
    return _fill(text)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have an expected-rows statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
