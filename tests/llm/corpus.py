"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.samples import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"ids spans kept score label row start length shard payload vector digest checksum".split(),
    *"bucket tile rank place n_words predicted component_id message_id parent_id".split(),
    "odd.name",
]

# Covers null and empty text, whitespace, punctuation, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 2024: they'll pay $1,234.50, won't they?!'s",
    "ΟΔΟΣ İstanbul STRAẞE ǅ \u212b e\u0301 \u0301a ﬁ",
    "no\xa0break \u2003 wide\u3000   space\x85 next\x1c \x00nul\u2028line \u200b",
    "漢字かな 한국어 \u1112\u1161\u11ab 👩\u200d👧 ½²Ⅷ \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "tabs\t\tand   spaces \n\n  end.  ",
]

_SYLLABLES = "th er an on re in ble tion ou es ié ñ".split()


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows and add conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def tokenizer_path(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def reference_token_ids(
    texts: list[str | None], name: str = "word_bpe_49k"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_null_safe(rows: list) -> list[tuple]:
    """Sort rows that may contain nulls."""
    return sorted(map(tuple, rows), key=repr)
