"""Helpers for building small test corpora. All texts, labels and vectors in this directory are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "One  two\tTHREE",
    "one two three",
    "  leading and trailing  ",
    "ÉCOLE école école Straße İstanbul ΣΑΣ",
    "no break em\u0085next\x1cfile　wide",
    "日本語のテキスト、そして 한국어 😀👩‍👩‍👧 \U00010348",
    "nul\x00byte � ▁under▁score▁ ﻿",
    "<s> </s> <unk> <0x41> <|endoftext|>x <|startoftext|>",
    "it's 12,345.67% -- we'll see!!! ''s",
    " " * 70 + "x" + "\n" * 9,
    "a" * 700,
    "ab" * 300,
]

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """id doc key count size rank digest original bucket group weight start stop spans owner place pool shard
slot piece length ids offset sequence_id score label language fold guess component component_id n_shingles vector
record fingerprint layout position step cell floor other links""".split()


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from tuples, with at most three partitions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def read_table_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def deduplicate_by_id(rows):
    """Map each non-null id to its maximum content value."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[1] is not None, row[1] or ""),
    )
    return dict(sorted_rows)


def with_edge_case_ids(rows):
    """Return the rows plus an exact duplicate, a row with a duplicate id and a row with a null id."""
    (last_id, text), (previous_id, _) = rows[-1], rows[-2]
    return [*rows, (last_id, text), (previous_id, text), (None, text)]


def find_connected_components(ids, edges):
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


class TextGenerator:
    """Generate synthetic words and texts from a small set of syllables."""

    def __init__(self, seed, syllables="ba be ko li mu na ré si ta vo zu ön"):
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def words(self, num_words):
        return [
            "".join(self.random.choices(self.syllables, k=self.random.randint(1, 4)))
            for _ in range(num_words)
        ]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            index = self.random.randrange(len(words) + 1)
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 2)
            )
        return " ".join(words)

    def numbered(self, texts):
        """Pair the texts with unique, shuffled ids, including negative and very large values."""
        ids = [i * 2**40 if i % 7 == 0 else i for i in range(-5, len(texts) - 5)]
        self.random.shuffle(ids)
        return list(zip(ids, texts))
