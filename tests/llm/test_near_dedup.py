from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm import near_dedup
from clicksieve.llm.minhash import MinHash
from clicksieve.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from clicksieve.llm.queries import NEAR_DUPLICATE_MINHASH
from tests.builders import rows_of
from tests.llm.corpus import (
    documents,
    sort_rows,
    find_connected_components,
    build_edge_case_rows,
    words,
)

CONFLICTING_COLUMN_NAMES = (
    "digest",
    "group",
    "key",
    "fields",
    "word",
    "bits",
    "keeper",
    "node",
    "_lookup_key_",
)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_dedup(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(len(sets), edges)
    return [
        (doc, len(sets[doc]), component_ids[doc], component_ids[doc] == doc)
        for doc in range(len(sets))
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    """Near-duplicate texts with similarities around the threshold, built by repeated random edits.

    Also includes a chain of overlapping texts, texts sharing a passage and a heavily duplicated text.
    """
    rng, texts = random.Random(1), []
    for length in (40, 150, 400):
        variants = [words(rng, length)]
        for _ in range(70):
            original = rng.choice(variants[:12])
            variants.append(
                apply_random_edits(rng, original, rng.randint(1, 1 + length // 50))
            )
        texts += variants
    chain, passage = words(rng, 400), words(rng, 90)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [passage + words(rng, rng.randint(1, 60)) for _ in range(60)]
    boundary_case = words(rng, 24)
    texts += [boundary_case, boundary_case[:21], boundary_case[4:]]
    texts += [["Few", "words"], ["few\t", "WORDS"], ["few"], ["É"], ["é"]]
    corpus = [
        *map(" ".join, texts),
        *(text for _, text in build_edge_case_rows()),
        *["a hot text"] * 150,
    ]
    rng.shuffle(corpus)
    return corpus


def test_components_match_brute_force(spark, families):
    marked = mark_near_duplicates(
        documents(spark, enumerate(families)), NEAR_DUPLICATE_MINHASH
    )
    assert rows_of(marked.drop("text")) == brute_force_dedup(families, 85)


def test_exact_search_finds_pairs_missed_by_star_edges_in_large_buckets(
    spark, families, monkeypatch
):
    edge_counts = []
    original_connected_components = near_dedup.connected_components

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_connected_components(edges)

    monkeypatch.setattr(near_dedup, "connected_components", spy_connected_components)
    minhash = MinHash(percent=80, bands=8, rows=1)
    marked = mark_near_duplicates(documents(spark, enumerate(families)), minhash)
    assert rows_of(marked.drop("text")) == brute_force_dedup(families, 80)
    assert all(
        edge_counts
    ), "both the stars and the exact search should have found links"


def test_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark):
    text = " ".join(words(random.Random(0), 50))
    rows = [
        (3, text),
        (3, text),
        (3, "other"),
        (None, text),
        (None, "lone"),
        (2, f"{text} more"),
    ]
    rows += [(2, f"{text} again"), (7, None), (7, None), (8, " "), (9, "other")]
    docs = documents(spark, rows, *CONFLICTING_COLUMN_NAMES, "kept")

    marked = mark_near_duplicates(docs)
    expected = [(3, 2, False)] * 2 + [
        (3, 3, True),
        (None, 2, False),
        (None, None, True),
    ]
    expected += [(2, 2, True)] * 2 + [(7, 7, True)] * 2 + [(8, 8, True), (9, 3, False)]
    extra_values = ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    actual = rows_of(
        marked, "doc_id", "component_id", "kept", *CONFLICTING_COLUMN_NAMES
    )
    assert actual == sort_rows(row + extra_values for row in expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated.drop("text")) == [
        (doc, *extra_values, "mine") for doc in (2, 3, 7, 7, 8, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 30, 300, 3000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    minhash = MinHash()
    estimates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        left, right = (
            np.sort(part) for part in (hashes[: 2 * size // 3], hashes[size // 3 :])
        )
        estimates.append((minhash.signature(left) == minhash.signature(right)).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.std(estimates) < 0.06


def test_assigns_one_bucket_per_band_unless_text_is_blank():
    signatures = NEAR_DUPLICATE_MINHASH.signatures(
        pa.array(["one", " ", "two words"])
    ).to_pylist()
    assert [(row["n_shingles"], len(set(row["buckets"]))) for row in signatures] == [
        (1, 40),
        (0, 0),
        (1, 40),
    ]
