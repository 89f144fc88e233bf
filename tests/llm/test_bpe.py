"""Test the BPE transducer and decoder against the tokenizers library and unbounded merging."""

import json
import random
from itertools import cycle, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from breachbook.llm.bpe import (
    BpeCodec,
    MergeTransducer,
    decode_documents,
    encode_documents,
    compute_lookahead_bound,
)
from breachbook.llm.ragged import Ragged
from breachbook.llm.tokenizing import library_encoder
from tests.comparison import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    reference_token_ids,
    tokenizer_path,
)
from tests.samples import make_df

TOKENIZER_NAMES = ["word_bpe_49k", "byte_bpe_50k"]
FRAGMENTS = [
    *set("".join(EDGE_CASE_TEXTS[1:])),
    "'s",
    "'re",
    "the",
    " ",
    " ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(sorted(FRAGMENTS)) | st.characters(codec="utf-8")).map(
    "".join
)


@pytest.fixture(scope="module", params=TOKENIZER_NAMES)
def tokenizer_json(request):
    return Path(tokenizer_path(request.param)).read_text("utf-8")


@pytest.fixture(scope="module")
def codec(tokenizer_json):
    return BpeCodec(tokenizer_json)


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def encode(encoder, texts):
    text_bytes = Ragged.from_binary(pa.array(texts, pa.string()))
    return [ids.tolist() for ids in encoder.encode(text_bytes)]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(TEXTS, max_size=4))
def test_encode_and_decode_match_library(tokenizer_json, codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(codec.encoder, texts) == expected
    assert encode(library_encoder(tokenizer_json), texts) == expected
    for ids in expected:
        assert codec.decode(np.array(ids, int)) == library.decode(
            ids, skip_special_tokens=False
        )


def test_encodes_words_longer_than_window(codec, library):
    letters = "".join(
        random.Random(1).choices("etaoinshr", k=5 * codec.transducer.window_size)
    )
    texts = [letters, "a" * 6001, "ha" * 3000, "." * 6000, "漢" * 2000]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(codec.encoder, texts) == expected


def test_transducer_streams_tokens_from_infinite_input(codec):
    tokens = list(islice(codec.transducer.tokens(cycle("endless")), 1000))
    assert "".join(tokens).startswith("endless" * 100)


def reference_bpe_merge(word, merges):
    symbols = [*word[:-1], word[-1] + "$"]
    for pair in merges:
        while pair in (pairs := list(pairwise(symbols))):
            index = pairs.index(pair)
            symbols[index : index + 2] = ["".join(pair)]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if (
            not left.endswith("$")
            and left + right not in tokens
            and len(left + right) < 6
        ):
            merges.append((left, right))
            tokens.append(left + right)
    transducer = MergeTransducer(merges, "$")
    word = "".join(rng.choices("ab", k=6 * transducer.window_size + seed))
    assert list(transducer.tokens(word)) == reference_bpe_merge(word, merges)


def test_lookahead_bound_depends_on_merge_order():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (compute_lookahead_bound(chain), compute_lookahead_bound(chain[::-1])) == (
        5,
        2,
    )
    with pytest.raises(ValueError, match="precedes"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")])


def test_decode_stream_buffers_incomplete_characters(codec, library):
    ids = [*library.encode("👩 漢字").ids, *random.Random(2).choices(range(256), k=300)]
    decoded_chunks = codec.decode_stream(np.array([token_id]) for token_id in ids)
    assert "".join(decoded_chunks) == library.decode(ids, skip_special_tokens=False)


def test_cross_word_normalizer_receives_unsplit_text(tokenizer_json):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "joined"}
    modified_json = json.dumps(
        json.loads(tokenizer_json) | {"normalizer": normalizer, "added_tokens": []}
    )
    expected = [Tokenizer.from_str(modified_json).encode("some a b c").ids]
    assert encode(library_encoder(modified_json), ["some a b c"]) == expected


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encodes_and_decodes_edge_case_rows(spark, odd_rows, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(
            odd_rows, reference_token_ids([text for _, text in odd_rows], name)
        )
    ]
    encoded_df = encode_documents(
        documents(spark, odd_rows).coalesce(1), tokenizer_path(name), True
    )
    assert sort_null_safe(encoded_df.collect()) == sort_null_safe(expected)


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, -1, 10**6, 65])]
    encoded_df = make_df(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    assert decode_documents(
        encoded_df, tokenizer_path(TOKENIZER_NAMES[1])
    ).collect() == [(1, ""), (2, "ab")]


def test_encode_handles_empty_input_and_does_not_shuffle(spark):
    encoded_df = encode_documents(
        make_df(spark, [], "doc_id long, text string"), tokenizer_path()
    )
    assert encoded_df.collect() == [] and "Exchange" not in physical_plan(encoded_df)
