"""Byte-pair encoding as a streaming transducer, and incremental decoding.

Each token depends only on a bounded lookahead, which can be computed from the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A word of any length can
therefore be encoded with a fixed-size sliding window.

Token ids match the `tokenizers` library for byte-level BPE files. Only Unicode normalization and
pre-tokenization are delegated to that library, so that both use the same Unicode tables.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breachbook.llm.ragged import Ragged
from breachbook.llm.tasks import Batches, Columns, map_partitions, map_texts
from breachbook.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID,
    MemoizedEncoder,
    broadcast_tokenizer,
    matches_literally,
    get_tokenizer_steps,
)

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_IDS_PER_STEP = 4096


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full `text`, without adding special tokens.

    `with_decoded` adds the `text` that `decode_documents` would return, in the same pass. Each
    input row produces one output row, including duplicates and rows with a null id. A null text
    encodes to an empty array. Other columns are ignored. No shuffle is required.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(doc_ids: pa.Array, texts: Ragged) -> Columns:
        codec = _load_codec(tokenizer.value)
        ids = codec.encoder.encode(texts)
        decoded = [[codec.decode(row) for row in ids]] if with_decoded else []
        return doc_ids, ids.to_lists(), *decoded

    schema = "doc_id long, ids array<int>" + (", text string" if with_decoded else "")
    return map_texts(docs, encode, schema, ENCODING_SLICE_BYTES)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`, including special tokens.

    A byte-level decoder restores the original bytes, replacing invalid UTF-8 with U+FFFD. If the
    tokenizer has no decoder, the raw vocabulary tokens are joined with spaces.
    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(batches: Batches) -> Iterator[Columns]:
        codec = _load_codec(tokenizer.value)
        for batch in batches:
            yield batch["doc_id"], [
                codec.decode(ids.values.to_numpy()) for ids in batch["ids"]
            ]

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    return map_partitions(
        encoded.select("doc_id", ids), decode, "doc_id long, text string"
    )


def compute_lookahead_bound(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of lookahead symbols needed to guarantee that a token is stable.

    The last symbol read is unstable because it may end the word. Instability propagates one token
    to the left whenever a merge could join that token to an unstable one. The next such merge has
    a later rank, and its right operand starts with this merge's left operand. The longest chain
    determines the bound.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    chain_lengths: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
            raise ValueError(
                f"the merge of {left!r} and {right!r} precedes that of a part"
            )
        prev_length = max(
            chain_lengths.get(right[: end + 1], 0) for end in range(len(right))
        )
        chain_lengths[left] = max(chain_lengths.get(left, 0), prev_length + len(left))
    return max(chain_lengths.values(), default=0) + 1


class MergeTransducer:
    """Reads the symbols of a word and emits its tokens as soon as they are stable."""

    def __init__(self, merges: Sequence[tuple[str, str]], end_of_word_suffix: str = ""):
        self.lookahead = compute_lookahead_bound(merges)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._products = [left + right for left, right in merges]
        self._word_end = end_of_word_suffix
        self.window_size = 2 * self.lookahead + max(map(len, self._products), default=1)

    def tokens(self, word: Iterable[str]) -> Iterator[str]:
        """Yield a word's tokens, buffering at most `window_size` symbols."""
        symbols = iter(word)
        window = list(islice(symbols, self.window_size))
        while len(window) == self.window_size:
            consumed = 0
            for token in self._merge(window):
                if consumed + len(token) + self.lookahead > self.window_size:
                    break
                consumed += len(token)
                yield token
            window = [*window[consumed:], *islice(symbols, consumed)]
        if window:
            window[-1] += self._word_end
            yield from self._merge(window)

    def _merge(self, symbols: list[str]) -> Iterator[str]:
        """Apply merges by rank, then left to right. A token keeps the index of its first symbol."""
        get_rank = self._ranks.get
        merged_tokens = self._products
        # The trailing empty sentinel never merges. As index -1, it also precedes the first part.
        parts = [*symbols, ""]
        prev_pos = [*range(-1, len(symbols))]
        next_pos = [*range(1, len(parts))]
        ranks = [*map(get_rank, pairwise(parts)), None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if rank != ranks[pos]:
                continue
            left, removed = prev_pos[pos], next_pos[pos]
            next_pos[pos] = right = next_pos[removed]
            prev_pos[right] = pos
            parts[pos] = merged = merged_tokens[rank]
            parts[removed], ranks[removed] = "", None
            ranks[left] = rank = get_rank((parts[left], merged))
            if rank is not None:
                heappush(heap, (rank, left))
            ranks[pos] = rank = get_rank((merged, parts[right]))
            if rank is not None:
                heappush(heap, (rank, pos))
        return filter(None, parts)


class BpeCodec:
    """A BPE encoder and decoder built from a tokenizer's JSON config."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_supported(config)
        model = config["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self.transducer = MergeTransducer(merges, model.get("end_of_word_suffix") or "")
        self.encoder = MemoizedEncoder(config, self._encode_chunks)

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ids = model["vocab"] | added_tokens
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_pattern or '(?!)'})").split
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str

        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        bytes_by_id = {
            id_: self._separator + to_bytes(token) for token, id_ in self._ids.items()
        }
        decode_table = [
            bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        tokens, offsets = [], [0]
        for chunk in chunks:
            for index, part in enumerate(self._split_at_added(chunk)):
                if index % 2:
                    tokens.append(part)
                elif part:
                    for word, _ in self._split_words(self._normalize(part)):
                        tokens.extend(self.transducer.tokens(word))
            offsets.append(len(tokens))
        return Ragged(
            np.array([self._ids[token] for token in tokens], TOKEN_ID),
            np.array(offsets),
        )

    def decode_stream(self, batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode batches of ids incrementally, buffering only an incomplete UTF-8 sequence."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        skip_bytes = len(self._separator)
        for ids in batches:
            valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
            content = Ragged.from_binary(self._spellings.take(valid_ids)).values
            if len(content):
                yield decoder.decode(content[skip_bytes:].tobytes())
                skip_bytes = 0
        yield decoder.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), _IDS_PER_STEP)
        return "".join(
            self.decode_stream(ids[pos : pos + _IDS_PER_STEP] for pos in starts)
        )


@lru_cache(maxsize=1)
def _load_codec(tokenizer_json: str) -> BpeCodec:
    return BpeCodec(tokenizer_json)


def _token_to_bytes(token: str) -> bytes:
    if all(symbol in _SYMBOL_TO_BYTE for symbol in token):
        return bytes(_SYMBOL_TO_BYTE[symbol] for symbol in token)
    return token.encode()


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        "merges" not in model
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or all(
            step["type"] != "ByteLevel"
            for step in get_tokenizer_steps(config, "pre_tokenizer")
        )
        or (decoder and decoder["type"] != "ByteLevel")
        or not all(map(matches_literally, config["added_tokens"]))
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
