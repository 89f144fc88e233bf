"""Read corpus tables from `<data_dir>/<name>.parquet` and locate the default tokenizer file."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachbook.errors import JobError
from breachbook.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema, which may have columns beyond `CORPUS_SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path`, defaulting to `$TOKENIZER_DIR/word_bpe_49k.json`."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError("name a tokenizer file, or its folder in TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
