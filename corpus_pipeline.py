"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, whose
labelled documents are used to train the classifiers. Every stage except the last preserves its
input columns. Null text is treated as empty, duplicate rows are treated identically until
deduplication keeps one per group, and every stage accepts an empty DataFrame.

Usage: ``spark-submit corpus_pipeline.py <corpus folder> <new output folder>``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import queries
from clicksieve.llm.frames import materialize, unique_column_name, filter_by_score
from clicksieve.llm.near_dedup import drop_near_duplicates
from clicksieve.llm.packing import pack
from clicksieve.llm.secrets import redact
from clicksieve.llm.vocabulary import read_tokenizer
from clicksieve.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.train_quality_model(spark, sf_dir)
    return filter_by_score(
        docs, model.score, F.col("score") >= queries.QUALITY_THRESHOLD
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return filter_by_score(
        docs, model.score, F.col("score") < queries.TOXICITY_THRESHOLD
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected credentials and recompute ``n_chars`` for the modified documents."""
    temp_col = unique_column_name(docs, "own_secrets")
    flag_col = unique_column_name(docs, "changed")
    scanned = queries.scan_sources(docs.withColumnRenamed("secrets", temp_col))
    masked = redact(scanned.withColumn(flag_col, F.size("secrets") > 0))
    n_chars = F.when(F.col(flag_col), F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(flag_col).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens and return the chunks and IDs."""
    return queries.scheduled_pieces(pack(docs, read_tokenizer(queries.BYTE_TOKENIZER)))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_dedup", keep_originals),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet before the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
