from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.llm.merkle import (
    compare,
    compare_trees,
    compare_versions,
    tree_of,
    with_fingerprints,
)
from tests.builders import rows_of
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows, generate_text

TEXTS = st.text("ab .!\n😀", max_size=12)


@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_are_equal(base_text, version_text):
    base = tree_of(base_text)
    version = tree_of(version_text)
    assert (base.fingerprint == version.fingerprint) == (base_text == version_text)
    assert base.lengths[0] == len(base_text)
    assert 0 <= compare(base, version).likeness == compare(version, base).likeness <= 1
    assert compare(base, base)[1:] == (1, [])


def test_tree_diff_locates_edited_sentences():
    rng = random.Random(0)
    head, old, middle, tail = (generate_text(rng, count) for count in (200, 1, 100, 50))
    new = "A new sentence. "
    inserted = "Two more. Of them.\n\n"
    edited = head + new + middle + inserted + tail
    diff = compare(tree_of(head + old + middle + tail), tree_of(edited))
    assert [edited[start:end] for start, end in diff.edits] == [new, inserted]
    assert diff.likeness == len(head + middle + tail) / (
        len(head + middle + tail) + max(len(old), len(new + inserted))
    )


def test_repeated_text_does_not_inflate_similarity():
    assert compare(tree_of("Same.\n"), tree_of("Same.\n" * 10)).likeness == 0.1
    assert compare(tree_of(""), tree_of("New")) == (
        tree_of("New").fingerprint,
        0,
        [(0, 3)],
    )


def test_stored_tree_comparison_matches_text_comparison(spark):
    rows = build_edge_case_rows()
    docs = documents(spark, rows, "fingerprint", "tree", "fields")
    docs = docs.withColumn("later", F.concat("text", F.lit("\nMore.")))
    expected = [
        (
            doc_id,
            tree_of(text or "").fingerprint,
            diff.likeness,
            len(diff.edits),
            "mine",
        )
        for doc_id, text in rows
        for new_text in ["" if text is None else f"{text}\nMore."]
        for diff in [compare(tree_of(text or ""), tree_of(new_text))]
    ]
    text_diffs = compare_versions(docs, {"change": "later"})
    columns = (
        "doc_id",
        "fingerprint",
        "change.likeness",
        F.size("change.edits"),
        "fields",
    )
    assert rows_of(text_diffs, *columns) == sort_rows(expected)

    stored_trees = with_fingerprints(docs).withColumnsRenamed(
        {"tree": "old", "fingerprint": "root"}
    )
    tree_diffs = compare_trees(with_fingerprints(stored_trees, "later"), "old", "tree")
    columns = "doc_id", "root", "likeness", F.size("edits"), "fields"
    assert rows_of(tree_diffs, *columns) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(
        with_fingerprints(documents(spark, [])), {"same": "text"}
    ).isEmpty()
