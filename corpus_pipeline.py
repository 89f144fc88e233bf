"""Filter, deduplicate, tokenize and pack raw documents into training sequences.

Each stage consumes the previous stage's full output and writes its result to shared storage as
Parquet, so losing an executor never recomputes an earlier stage. All stages except the last
preserve their input columns, including extra ones. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.llm.jaccard import deduplicate_by_component
from breachbook.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from breachbook.llm.quality_classifier import fit_classifier, filter_by_quality_score
from breachbook.llm.quality_rules import fit_log_ratios, filter_by_quality_rules
from breachbook.llm.repeats import remove_duplicate_spans
from breachbook.llm.tables import (
    read_corpus_table,
    read_trusted_ids,
    resolve_tokenizer_path,
)
from breachbook.session import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those dissimilar to the trusted documents."""
    return filter_by_quality_rules(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the unfiltered corpus, since the rules drop most negative examples.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality_score(docs, fit_classifier(training_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_by_component(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte spans, recompute `n_chars`, and drop empty documents."""
    cleaned = remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return cleaned.filter(F.col("n_chars") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the packed sequences."""
    packed_chunks = assign_chunks_to_sequences(
        tokenize_and_chunk(docs, resolve_tokenizer_path())
    )
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return packed_chunks.select(*chunk_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
