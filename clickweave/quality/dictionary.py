"""Load the data dictionary: a TOML file with each published table's dataset, column descriptions and tests."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path


@dataclass(frozen=True)
class TableEntry:
    """A table's metadata: ``columns`` maps column names to descriptions, and ``tests`` maps them to test types."""

    dataset: str = "default"
    columns: Mapping[str, str] = field(default_factory=dict)
    tests: Mapping[str, Sequence[str]] = field(default_factory=dict)


DataDictionary = Mapping[str, TableEntry]


def load_dictionary(path: str | None = None) -> DataDictionary:
    """Load the data dictionary from a local file, defaulting to the one bundled with the package."""
    text = Path(path or Path(__file__).with_name("dictionary.toml")).read_text(
        encoding="utf-8"
    )
    return {table: TableEntry(**entry) for table, entry in tomllib.loads(text).items()}
