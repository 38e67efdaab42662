"""Byte-level BPE with a backtracking encoder and an offset table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. The encoder therefore does not
need to replay merges. It takes the longest matching token, falls back to shorter ones until one is
compatible with the previous token, and never revisits a failed position, so it runs in time linear
in the word length.

The operators are narrow transformations with no shuffle. Token ids are packed as little-endian
unsigned 32-bit integers, which can be read with ``numpy.frombuffer(token_ids, "<u4")``.
"""

import json
import re
from functools import lru_cache, partial
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers.pre_tokenizers import ByteLevel

from storylake.llm.arrays import binary_array, flatten_bytes
from storylake.llm.documents import select_texts
from storylake.llm.runtime import map_batches
from storylake.llm.word_cache import CUT_CHARACTERS, TOKEN_ID, WordCache

PAIR_TABLE_ENTRIES = 2**17
ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"

# Vocabulary files map these bytes to themselves and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    The ids match the tokenizers library without added special tokens; special token text inside a
    document is encoded as that token. Null and empty texts produce no tokens. Text is never
    truncated, and rows with null or duplicate ids are encoded like any other. Other columns are
    ignored, and empty input produces no rows.
    """
    definition = _broadcast_definition(documents, tokenizer_file)
    return map_batches(
        select_texts(documents), partial(_encode_batch, definition), ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, preserving the other columns.

    Special tokens are included in the text. Null decodes to an empty string, out-of-vocabulary ids
    are skipped, and invalid UTF-8 becomes U+FFFD. An existing ``text`` column is replaced.
    """
    definition = _broadcast_definition(encoded_df, tokenizer_file)
    passthrough_df = encoded_df.drop("token_ids", "text")

    def decode_batch(batch: pa.RecordBatch):
        return *batch.drop_columns("token_ids").columns, _decode_token_ids(
            definition, batch["token_ids"]
        )

    schema = passthrough_df.withColumn("text", lit(None).cast("string")).schema.toDDL()
    return map_batches(encoded_df.drop("text"), decode_batch, schema)


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the output of ``encode`` plus a ``text`` column decoded from its token ids.

    Chaining ``encode`` and ``decode`` would need two Python workers per core and twice the memory.
    """
    definition = _broadcast_definition(documents, tokenizer_file)

    def round_trip_batch(batch: pa.RecordBatch):
        *other_columns, token_ids = _encode_batch(definition, batch)
        return *other_columns, token_ids, _decode_token_ids(definition, token_ids)

    return map_batches(
        select_texts(documents), round_trip_batch, f"{ENCODED_SCHEMA}, text string"
    )


class BacktrackingEncoder:
    """Encodes single words in the ``vocabulary`` alphabet, equivalent to applying ``merges``."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        vocab_size = max(vocabulary.values()) + 1
        self._merge_rank = {
            (vocabulary[a], vocabulary[b]): n for n, (a, b) in enumerate(merges)
        }
        self._parts = [None] * vocab_size
        self._made_at = [-1] * vocab_size
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = reachable.get(left), reachable.get(right)
            # A merge is unreachable if an earlier merge always crosses the boundary of its pair.
            if None not in pair and self._border_holds(*pair, until=rank):
                token = reachable[left + right] = vocabulary[left + right]
                self._parts[token], self._made_at[token] = pair, rank

        self._length = [0] * vocab_size
        self._shorter = [None] * vocab_size
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
            self._length[token] = len(text)
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()
        # Few of the billions of possible pairs occur, so compute compatibility lazily and cache it.
        self._compatible = lru_cache(PAIR_TABLE_ENTRIES)(self._border_holds)

    def _border_holds(self, left: int, right: int, until: float = inf) -> bool:
        """Check that no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens in reverse order, checking each pair at the
        boundary. For merges of equal rank, the leftmost takes priority.
        """
        while self._merge_rank.get((left, right), inf) >= until:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left, until = self._parts[left][1], left_rank
            elif right_rank >= 0:
                right = self._parts[right][0]
                until = right_rank + 1
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a single word as token ids."""
        lengths = self._length
        next_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [None] * (len(word) + 1)
        for end_index, token in self._matcher.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens, failed_positions = [], set()
        position, token = 0, longest_match[0]
        while position < len(word):
            if token is None:
                failed_positions.add(position)
                position -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif position + lengths[token] in failed_positions or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return tokens


def _broadcast_definition(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Validate that a tokenizer file defines plain byte-level BPE, and broadcast its contents."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            CUT_CHARACTERS & set(token["content"]) for token in config["added_tokens"]
        )
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{tokenizer_file} does not define a plain byte-level BPE")
    return df.sparkSession.sparkContext.broadcast(definition)


def _encode_batch(definition: Broadcast, batch: pa.RecordBatch):
    ids, offsets = _get_encoder(definition.value).encode(batch["text"])
    return batch["doc_id"], np.diff(offsets), binary_array(ids, offsets)


def _decode_token_ids(definition: Broadcast, token_ids: pa.Array) -> list[str]:
    table = _get_offset_table(definition.value)
    packed, offsets = flatten_bytes(token_ids.fill_null(b""))
    data, token_offsets = flatten_bytes(
        table.take(np.minimum(packed.view(TOKEN_ID), len(table) - 1))
    )
    byte_strings = binary_array(
        data, token_offsets[offsets // TOKEN_ID.itemsize]
    ).to_pylist()
    return [text.decode(errors="replace") for text in byte_strings]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache:
    config = json.loads(definition)
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    encoder = BacktrackingEncoder(config["model"]["vocab"], merges)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    # Use the library's own pre-tokenizer, since letter classification varies by Unicode version.
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode_words(words: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for word in words:
            for segment in special_token_pattern.split(word):
                if segment in special_tokens:
                    ids.append(special_tokens[segment])
                else:
                    for pre_token, _ in pre_tokenize(segment):
                        ids += encoder.encode(pre_token)
            offsets.append(len(ids))
        return binary_array(np.array(ids, TOKEN_ID), offsets)

    return WordCache(encode_words)


@lru_cache(maxsize=1)
def _get_offset_table(definition: str) -> pa.Array:
    """Build an id-to-bytes lookup table in one buffer, with an empty last entry for unknown ids."""
    config = json.loads(definition)
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = special_tokens | {
        token: text.translate(code_point_to_byte).encode("latin-1")
        for text, token in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return pa.array(
        [token_bytes.get(n, b"") for n in range(max(token_bytes) + 2)],
        pa.large_binary(),
    )
