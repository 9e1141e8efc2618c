"""Synthetic test documents and simple reference implementations to check the operators against."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "It's  we'll I'M 'tis ''s  x\n\n y \n",
    "İstanbul ΟΔΟΣ Straße é K ǅ ﬁ",
    "日本語のテキスト、そして😀 👩‍👩‍👧    x　y\u0085 z \x1c \x00 w",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "12345 3.14 ٣٤ x2y a_b-c </w> word</w>",
    "ab" * 3000 + " " + "=" * 2001,
]

_SYLLABLES = "ka ro mi ten sul va ne dor pi lu an ost er ché mü".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences of 5 to 12 words, averaging four sentences per paragraph."""
    return "".join(
        " ".join(words(rng, rng.randint(5, 12))).capitalize()
        + rng.choice([". "] * 3 + [".\n"])
        for _ in range(num_sentences)
    )


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 4000)]))
    return [
        *rows,
        rows[4],
        (4, "another text of this id"),
        (None, "a text without an id"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame in up to three partitions, with extra columns set to "mine"."""
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    return docs.withColumns({name: F.lit("mine") for name in extra_columns})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """For each node in ``range(num_nodes)``, return the smallest node in its connected component."""
    component_ids = list(range(num_nodes))
    for a, b in edges:
        if component_ids[a] != component_ids[b]:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if value == high else value for value in component_ids]
    return component_ids
