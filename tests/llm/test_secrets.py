"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from clicksieve.llm.queries import secret_findings
from clicksieve.llm.secrets import BASE_KINDS, redact, scan_secrets
from tests.builders import create_df, rows_of
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows

REPO_DOCUMENT_SCHEMA = "doc_id long, text string, owner string, repository string"
VENDOR_TOKEN = "ghp_" + "Zq81mKd7Tr4Lw9Xb2Nc5Vf0Hs3Jp6Yg"


def find_base_spans(text: str) -> list[tuple[int, int, str]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m.span(), m[2], "assign", 6)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
        ),
        *((m.span(), m[0], "access", 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.span(), m[0], "hex", 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    spans = [
        (*span, kind)
        for span, value, kind, min_length in matches
        if len(value) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_findings(scanned_df, *fields: str) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            [tuple(finding[field] for field in fields) for finding in row.secrets],
        )
        for row in scanned_df.collect()
    )


def test_base_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
    ]
    fragments += [
        "AKIA",
        "Q7" * 7,
        "Z",
        "abcdef012345",
        "abcdef01234",
        "😀",
        "\n",
        "abcde",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += ["token=token: abcdefgh", "x " * 200_000 + "secret='abcdef'"]
    rows = [
        *enumerate(texts, 100),
        (100, texts[0]),
        (None, texts[-1]),
        *build_edge_case_rows(),
    ]
    docs_df = documents(
        spark, rows, "row", "candidates", "secrets", "owner", "key", "kind"
    )
    scanned_df = scan_secrets(docs_df, "owner", F.lit(None).cast("string"))
    expected = sort_rows((doc_id, find_base_spans(text or "")) for doc_id, text in rows)
    assert collect_findings(scanned_df, "start", "end", "kind") == expected
    assert {kind for _, spans in expected for *_, kind in spans} == set(BASE_KINDS)
    assert set(rows_of(scanned_df, "row", "candidates", "key", "kind")) == {
        ("mine",) * 4
    }


def test_assignment_span_starts_at_key_name(spark, output):
    text = f"😀 Token = '{'0a1b2c' * 4}' secret=short AKIA{'Q7' * 8}"
    rows = [(1, text, None, None), (2, None, "en", "web")]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df.write.parquet(f"{output}/documents.parquet")
    columns = "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    spans = "assign:2:35,hex:11:35,access:50:70"
    assert rows_of(secret_findings(spark, output), *columns) == [
        (1, 1, 1, 1, spans, hashlib.sha256(spans.encode()).hexdigest()),
        (2, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    ]


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    example_text = "token = Kd7Tr4Lw9X"
    private_text = "token = Pw3Qz8Mn1B"
    forked_text = "token = Hs3Jp6Yg0V"
    rows = [(1, example_text, owner, "docs") for owner in ("ann", "bo", None, None)]
    rows += [(2, private_text, "ann", f"service {i % 12}") for i in range(24)]
    rows += [(3, forked_text, f"owner {i % 2}", f"fork {i}") for i in range(10)]
    rows += [(4, "password: your_password secret=aaaaaaaa", "ann", "docs")]
    rows += [
        (5, f"use {VENDOR_TOKEN}", "ann", "docs"),
        (6, "db://me:Tr4Lw9Xb@host", "bo", None),
    ]
    rows += [(7, f"use {VENDOR_TOKEN}0", owner, "docs") for owner in "xyz"]
    scanned_df = scan_secrets(
        create_df(spark, rows, REPO_DOCUMENT_SCHEMA), "owner", "repository"
    )
    assert dict(
        collect_findings(scanned_df, "kind", "verdict", "n_owners", "n_repositories")
    ) == {
        1: [("assign", "example", 3, 3)],
        2: [("assign", "live", 1, 12)],
        3: [("assign", "example", 2, 10)],
        4: [("assign", "placeholder", 1, 1)] * 2,
        5: [("vendor", "live", 1, 1)],
        6: [("url", "live", 1, 1)],
        7: [],
    }
    assert scanned_df.count() == len(rows)
    redacted = dict(rows_of(redact(scanned_df, ["live"]), "doc_id", "text"))
    assert (redacted[1], redacted[2], redacted[5]) == (
        example_text,
        "token = [SECRET]",
        "use [SECRET]",
    )


def test_rescan_after_redaction_finds_no_secrets(spark):
    overlapping_secrets = f"é token='{'0a1b2c' * 5}-x' and AKIA{'Q7' * 8}."
    rows = [
        (0, overlapping_secrets, "ann", "a"),
        (1, None, "ann", "a"),
        (2, "", None, None),
    ]
    redacted_df = redact(
        scan_secrets(
            create_df(spark, rows, REPO_DOCUMENT_SCHEMA), "owner", "repository"
        )
    )
    assert rows_of(redacted_df, "text") == [
        ("",),
        ("é token='[SECRET]' and [SECRET].",),
        (None,),
    ]
    assert (
        scan_secrets(redacted_df, "owner", "repository")
        .filter("size(secrets) > 0")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        redact(
            scan_secrets(
                create_df(spark, [], REPO_DOCUMENT_SCHEMA), "owner", "repository"
            )
        ).collect()
        == []
    )
