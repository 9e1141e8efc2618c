"""Detects credentials in texts and classifies them by how widely they occur in the corpus.

A value shared by many owners is treated as a documentation example. A high-entropy value with a
single owner is probably live. Values are compared by hash and appear in no result column.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clicksieve.functions import ColumnOrName, to_column
from clicksieve.llm.frames import text_of, unique_column_name, join_lookup
from clicksieve.llm.workers import prepare_workers, text_udf
from clicksieve.operators.skew import lookup_join
from clicksieve.storage.workspace import checkpoint


class SecretDetector(NamedTuple):
    """A regex whose only capture group is the value. Values under ``least_length`` are dropped.

    A finding spans the value and, if ``spans_name`` is set, the key name matched before it.
    """

    kind: str
    pattern: str
    least_length: int
    spans_name: bool = False


#: Matches from these detectors are always reported.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        spans_name=True,
    ),
    SecretDetector("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretDetector("hex", r"([0-9a-f]{24,})", 24),
)
#: Published token formats and common password locations. Reported only if classified as live.
EXTRA_DETECTORS = (
    SecretDetector(
        "vendor",
        r"\b((?:gh[opsru]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza)[\w-]+)",
        24,
    ),
    SecretDetector("bearer", r"\b[Bb]earer +([\w.~+/=-]+)", 20),
    SecretDetector("url", r"://[\w.%+-]+:([\w.%+!$&*=~-]+)@", 6),
    SecretDetector("private_key", r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]+)", 64),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
VERDICTS = ("live", "example", "placeholder")

_DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS
# Keywords that indicate a placeholder value.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|your|xxxx", re.I
)
_MIN_ENTROPY_BITS = 2.5

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_hash": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class ExampleThresholds:
    """Thresholds for classifying a value as an example.

    It needs at least ``owners`` owners, or at least two owners and ``repositories`` repositories.
    """

    owners: int = 3
    repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    owner: ColumnOrName,
    repository: ColumnOrName,
    text: str = "text",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Add ``secrets``: each finding's kind, start, end, verdict, n_owners and n_repositories.

    Offsets are in code points, with the end exclusive. Findings are sorted by start and then by
    detector order; those of different kinds may overlap. A null or empty text has no findings.
    All null owners count as one, as do an owner's null repositories. Duplicate rows count once.
    An assignment's span starts at its key name; ``value_start`` is the offset of a finding's value.

    Only rows with candidates are checkpointed and shuffled. The rest are reread from the input.
    """
    scan_udf = text_udf(
        docs.sparkSession,
        _find_candidates,
        from_arrow_type(_CANDIDATES_TYPE).simpleString(),
    )
    candidates_col = unique_column_name(docs, "candidates")
    row_id_col = unique_column_name(docs, "row")
    scanned = docs.withColumn(
        candidates_col, F.explode(F.array(scan_udf(text_of(text))))
    )
    matched = scanned.where(F.size(candidates_col) > 0).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    matched = checkpoint(matched)
    occurrences = matched.select(
        F.col(row_id_col).alias("row"),
        to_column(owner).alias("owner"),
        to_column(repository).alias("repository"),
        F.posexplode(candidates_col).alias("place", "candidate"),
    ).select("row", "owner", "repository", "place", "candidate.*")

    classified = lookup_join(
        occurrences, count_owners_and_repositories(occurrences), ["value_hash"]
    )
    classified = classified.withColumn("verdict", _verdict(thresholds))
    span_cols = "start", "end", "value_start"
    finding = F.struct("kind", *span_cols, "verdict", "n_owners", "n_repositories")
    is_reported = F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")
    reported = F.collect_list(
        F.when(is_reported, F.struct("place", finding.alias("finding")))
    )
    findings = classified.groupBy("row").agg(
        F.sort_array(reported)["finding"].alias("secrets")
    )

    empty_secrets = F.array().cast(findings.schema["secrets"].dataType).alias("secrets")
    unmatched = (
        scanned.where(F.size(candidates_col) == 0)
        .drop(candidates_col, "secrets")
        .select("*", empty_secrets)
    )
    return (
        join_lookup(matched, F.col(row_id_col), findings)
        .drop(candidates_col, row_id_col)
        .union(unmatched)
    )


def count_owners_and_repositories(occurrences: DataFrame) -> DataFrame:
    """Return ``n_owners`` and ``n_repositories`` for each ``value_hash``.

    Counts are aggregated in stages so that a hot key's rows are never shuffled to a single task.
    """
    return (
        occurrences.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def redact(
    scanned: DataFrame,
    verdicts: Collection[str] = VERDICTS,
    mask: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """Mask the values of findings with the given verdicts, and drop the ``secrets`` column.

    Overlapping findings share a mask. Texts without findings, including nulls, are unchanged.
    """
    prepare_workers(scanned.sparkSession)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [_mask_spans(content, spans, mask) for content, spans in pairs], pa.string()
        )

    to_redact = F.filter("secrets", lambda finding: finding["verdict"].isin(*verdicts))
    has_findings = F.coalesce(F.size("secrets") > 0, F.lit(False))
    redacted = scanned.where(has_findings).withColumn(
        text, mask_texts(text_of(text), to_redact)
    )
    return redacted.union(scanned.where(~has_findings)).drop("secrets")


def _verdict(thresholds: ExampleThresholds) -> Column:
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_widespread = (n_owners > 1) & (n_repositories >= thresholds.repositories)
    return (
        F.when((n_owners >= thresholds.owners) | is_widespread, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )


def _find_candidates(texts: pa.StringArray) -> pa.ListArray:
    """Prefilter with one Arrow regex pass, then extract spans from the few texts that match."""
    combined_pattern = "|".join(detector.pattern for detector in _DETECTORS)
    matches = pc.match_substring_regex(texts, combined_pattern).to_pylist()
    candidates = [
        _scan_text(text.as_py()) if matched else []
        for text, matched in zip(texts, matches)
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _scan_text(text: str) -> list[tuple[str, int, int, int, bytes, bool]]:
    candidates = [
        (
            kind,
            match.start(0 if spans_name else 1),
            match.end(1),
            match.start(1),
            hashlib.sha256(match[1].encode()).digest(),
            _looks_live(match[1]),
        )
        for kind, pattern, min_length, spans_name in _DETECTORS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(candidates, key=lambda candidate: candidate[1])


def _looks_live(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not _PLACEHOLDER.search(value)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["value_start"]):
        if span["value_start"] >= position:
            parts += text[position : span["value_start"]], mask
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
