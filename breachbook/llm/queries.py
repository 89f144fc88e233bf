"""Entry points that apply each corpus operator to a full table in `data_dir`.

They return sizes and digests for comparing runs. To get the underlying texts, ids and spans, use
the operator modules directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.llm.bpe import encode_documents
from breachbook.llm.chat import format_turns
from breachbook.llm.jaccard import near_duplicate_components
from breachbook.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from breachbook.llm.quality_classifier import fit_classifier, score_documents
from breachbook.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from breachbook.llm.repeats import find_duplicate_spans
from breachbook.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_trusted_ids,
    resolve_tokenizer_path,
)
from breachbook.llm.token_files import read_token_files, write_token_files
from breachbook.llm.top_k import quantize, top_k_search
from breachbook.llm.warc import read_warc, write_warc
from breachbook.session import new_work_dir


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(tokenizer), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back the record metadata."""
    output_dir = output or new_work_dir(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Run a top-k inner product search over all vectors for each vector with an id divisible by 20."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels that aren't held out, and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, directly or transitively."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document statistics."""
    return find_duplicate_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with a loss mask over the assistant messages."""
    return format_turns(read_corpus_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document by heuristic rules and similarity to those labelled high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality_rules(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to binary token files and read back a summary of each document."""
    output_dir = output or new_work_dir(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, resolve_tokenizer_path(tokenizer))
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )
