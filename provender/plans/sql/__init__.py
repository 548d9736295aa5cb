"""DuckDB statements of some analyses, written plainly over the raw tables (each
table registered as a view under its own name).  Tests compare the Spark plans with
them on generated data; they state the same results independently of the
DataFrame formulations (range joins, single windows, unions per bucket)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_TEXT = {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}


# Statements that build on another name it as ``__<name>__``; files starting with "_"
# are such building blocks only.
_BLOCKS = ("experiment_population", "classify_channels", "visit_flags", "revenue_waterfall", "_sku_rows", "stage_visits")


def _expand(text: str) -> str:
    for block in _BLOCKS:
        body = "\n".join(line for line in _TEXT[block].splitlines() if not line.startswith("--"))
        text = text.replace(f"__{block.lstrip('_')}__", f"(\n{body}\n)")
    return text


ORACLE_SQL: dict[str, str] = {name: _expand(text) for name, text in _TEXT.items() if not name.startswith("_")}
