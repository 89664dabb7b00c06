"""What the queries return, stated a second time in plain SQL for DuckDB. The tests compare the two.

Each file holds one statement and is named after what it computes. A statement may select from another
by that name. Where it needs another one over different input, it writes ``{name input=other_input}``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_VARIANT_PATTERN = re.compile(r"\{([a-z_]+)((?: \w+=\w+)+)\}")


def names() -> set[str]:
    """The names of all statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def statement(name: str, **swapped: str) -> str:
    """A statement, with all those that it builds on as common table expressions."""
    parts: dict[str, str] = {}
    known = names()

    def add(part: str) -> None:
        text = (_SQL_DIR / f"{swapped.get(part, part)}.sql").read_text(encoding="utf-8")
        for source in _SOURCE_TABLE_PATTERN.findall(text):
            if source in known and source not in parts:
                add(source)
        parts[part] = _VARIANT_PATTERN.sub(_render_variant, text)

    add(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        + f"\nSELECT * FROM {name}"
    )


def _render_variant(match: re.Match) -> str:
    return (
        f"({statement(match[1], **dict(pair.split('=') for pair in match[2].split()))})"
    )
