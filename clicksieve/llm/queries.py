"""Named queries that apply a corpus operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``. Large outputs are
reported as hashes so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import bpe
from clicksieve.llm.embedding_dedup import mark_similar_vectors
from clicksieve.llm.labelled import is_held_out
from clicksieve.llm.minhash import MinHash
from clicksieve.llm.near_dedup import mark_near_duplicates
from clicksieve.llm.packing import PackingResult, pack
from clicksieve.llm.quality import QualityModel, fit_quality
from clicksieve.llm.secrets import BASE_KINDS, scan_secrets
from clicksieve.llm.token_counts import count_tokens
from clicksieve.llm.toxicity import ToxicityModel, fit_toxicity
from clicksieve.llm.vocabulary import read_tokenizer
from clicksieve.operators.skew import spread
from clicksieve.sources import archive

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 512
NEAR_DUPLICATE_MINHASH = MinHash(percent=85, bands=40, rows=8)


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's credential counts by kind and their spans by verdict."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_sources(read_documents(spark, corpus)).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def similar_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's match count (cosine similarity >= 0.95), component and ``kept`` flag."""
    marked = mark_similar_vectors(archive.read(spark, corpus, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER)
    encoded = bpe.encode(read_documents(spark, corpus), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard >= 0.85) and ``kept`` flag."""
    marked = mark_near_duplicates(read_documents(spark, corpus), NEAR_DUPLICATE_MINHASH)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 1024 tokens."""
    packed = pack(read_documents(spark, corpus), read_tokenizer(BYTE_TOKENIZER))
    return scheduled_pieces(packed).drop("ids")


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = train_quality_model(spark, corpus).score(read_documents(spark, corpus))
    return _select_predictions(scored, QUALITY_THRESHOLD)


def document_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_documents(spark, corpus), read_tokenizer(BYTE_TOKENIZER))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = train_toxicity_model(spark, corpus).score(read_documents(spark, corpus))
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents into enough partitions to use every core."""
    return spread(archive.read(spark, corpus, "documents"), ["doc_id"])


def train_quality_model(spark: SparkSession, corpus: str) -> QualityModel:
    return fit_quality(
        read_documents(spark, corpus), _read_training_labels(spark, corpus)
    )


def train_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    return fit_toxicity(
        read_documents(spark, corpus), _read_training_labels(spark, corpus)
    )


def scan_sources(docs: DataFrame) -> DataFrame:
    """Scan for secrets, treating ``source`` as the owner and ``lang`` as its repository."""
    return scan_secrets(docs, owner="source", repository="lang")


def scheduled_pieces(packed: PackingResult) -> DataFrame:
    """Return the pieces with their token ids, CRC32 checksum, training step and rank."""
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = packed.pieces.withColumn("ids_crc32", F.crc32("ids"))
    scheduled = pieces.join(packed.schedule.hint("shuffle_hash"), "sequence_id")
    return scheduled.select(*columns, "context", "step", "rank", "ids")


def _read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    return archive.read(spark, corpus, "labels").filter(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
