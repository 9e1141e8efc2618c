"""Merkle trees of documents: equal roots mean equal texts, and differing subtrees locate edits.

Documents are split into sections, paragraphs and sentences. A paragraph includes its trailing line
breaks. A section ends at a blank line or at a boundary chosen by paragraph hash (content-defined
chunking), so even without blank lines, an insertion does not shift section boundaries elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clicksieve.functions import ColumnOrName
from clicksieve.llm.frames import text_of, with_struct_fields
from clicksieve.llm.workers import prepare_workers, text_udf

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", re.ASCII)
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 20
# Domain separation prefixes: a leaf and a branch with identical bytes hash differently.
_LEAF, _BRANCH = b"\x00", b"\x01"

_TREE_TYPE = pa.struct(
    {
        "digests": pa.list_(pa.binary()),
        "lengths": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
    }
)
_FINGERPRINT_TYPE = pa.struct({"fingerprint": pa.string(), "tree": _TREE_TYPE})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"fingerprint": pa.string(), "likeness": pa.float64(), "edits": _SPANS_TYPE}
)


class MerkleTree(NamedTuple):
    """Each node's digest, text length in code points and subtree node count, in pre-order."""

    digests: list[bytes]
    lengths: list[int]
    sizes: list[int]

    @property
    def fingerprint(self) -> str:
        return self.digests[0].hex()


class Comparison(NamedTuple):
    """The result of comparing a version with a base text.

    ``likeness`` is the fraction of the longer text covered by nodes common to both trees, so moved
    text counts as shared; two empty texts score 1. ``edits`` are the spans of the version, in code
    points, that are missing from the base.
    """

    fingerprint: str
    likeness: float
    edits: list[tuple[int, int]]


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (the root digest in hex) and ``tree`` (for :func:`compare_trees`).

    Every character is hashed, including whitespace. Null and empty texts have the same fingerprint.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.StructArray:
        trees = map(tree_of, texts.to_pylist())
        return pa.array([(tree.fingerprint, tree) for tree in trees], _FINGERPRINT_TYPE)

    return_type = from_arrow_type(_FINGERPRINT_TYPE).simpleString()
    return with_struct_fields(
        docs,
        text_udf(docs.sparkSession, compute_fingerprints, return_type)(text_of(text)),
    )


def compare_trees(df: DataFrame, base: str, version: str) -> DataFrame:
    """Compare two tree columns and add the :class:`Comparison` fields, without needing the texts.

    A null tree is treated as the empty text.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare_udf(bases: pa.Array, versions: pa.Array) -> pa.Array:
        base_trees, version_trees = (
            [
                MerkleTree(**fields) if fields else tree_of("")
                for fields in trees.to_pylist()
            ]
            for trees in (bases, versions)
        )
        return pa.array(map(compare, base_trees, version_trees), _COMPARISON_TYPE)

    return with_struct_fields(df, compare_udf(base, version))


def compare_versions(
    docs: DataFrame, versions: Mapping[str, ColumnOrName], text: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint`` and a :class:`Comparison` column for each named version.

    Trees stay local to the task, and paragraphs shared between versions are hashed only once. A
    null version is treated as empty.
    """
    prepare_workers(docs.sparkSession)
    return_type = pa.struct(
        {"fingerprint": pa.string(), **dict.fromkeys(versions, _COMPARISON_TYPE)}
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def compare_udf(texts: pa.Array) -> pa.Array:
        paragraph_tree = cache(_build_paragraph_tree)
        results = []
        for row in texts.to_pylist():
            base, *version_trees = (tree_of(content, paragraph_tree) for content in row)
            results.append(
                (base.fingerprint, *(compare(base, tree) for tree in version_trees))
            )
        return pa.array(results, return_type)

    return with_struct_fields(
        docs, compare_udf(F.array(*map(text_of, (text, *versions.values()))))
    )


def tree_of(
    text: str, paragraph_tree: Callable[[str], MerkleTree] | None = None
) -> MerkleTree:
    sections, current_section = [], []
    for paragraph in _PARAGRAPH.findall(text):
        current_section.append((paragraph_tree or _build_paragraph_tree)(paragraph))
        if (
            paragraph.endswith("\n\n")
            or current_section[-1].digests[0][0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_parent_tree(current_section))
            current_section = []
    return _build_parent_tree(
        [*sections, _build_parent_tree(current_section)]
        if current_section
        else sections
    )


def compare(base: MerkleTree, version: MerkleTree) -> Comparison:
    removed = _find_missing_spans(base, version)
    added = _find_missing_spans(version, base)
    shared_length = min(
        tree.lengths[0] - sum(end - start for start, end in spans)
        for tree, spans in ((base, removed), (version, added))
    )
    max_length = max(base.lengths[0], version.lengths[0])
    return Comparison(
        version.fingerprint, shared_length / max_length if max_length else 1.0, added
    )


def _find_missing_spans(tree: MerkleTree, other: MerkleTree) -> list[tuple[int, int]]:
    """Return the spans of ``tree`` that are missing from ``other``, skipping shared subtrees."""
    other_digests, spans = set(other.digests), []
    digests, lengths, sizes = tree
    node = position = 0
    while position < lengths[0]:
        if digests[node] in other_digests:
            position += lengths[node]
            node += sizes[node]
            continue
        if sizes[node] == 1:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            position += lengths[node]
            spans.append((start, position))
        node += 1
    return spans


def _hash(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()


def _build_paragraph_tree(paragraph: str) -> MerkleTree:
    sentences = _SENTENCE.findall(paragraph)
    leaves = [_hash(_LEAF + sentence.encode()) for sentence in sentences]
    return MerkleTree(
        [_hash(_BRANCH + b"".join(leaves)), *leaves],
        [len(paragraph), *map(len, sentences)],
        [len(leaves) + 1] + [1] * len(leaves),
    )


def _build_parent_tree(children: Sequence[MerkleTree]) -> MerkleTree:
    digests = [_hash(_BRANCH + b"".join([child.digests[0] for child in children]))]
    lengths = [sum([child.lengths[0] for child in children])]
    sizes = []
    for child in children:
        digests += child.digests
        lengths += child.lengths
        sizes += child.sizes
    return MerkleTree(digests, lengths, [len(digests), *sizes])
