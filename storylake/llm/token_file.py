"""The token store file format. All numbers are little-endian signed 64-bit integers.

=========  ==========================================================================
shards     one serialized ``Grammar`` per ``shard_tokens`` tokens in the file's stream
directory  the byte offset of each shard, then the end offset of the last shard
documents  ascending document ids, then their token offsets, then the final end offset
trailer    ``shard_tokens``, the number of shards, the number of documents, ``MAGIC``
=========  ==========================================================================

Documents can span shards, so there is no limit on document length.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from storylake.llm import grammar
from storylake.llm.arrays import lengths_to_offsets
from storylake.llm.word_cache import TOKEN_ID

MAGIC = b"REPAIR01"
TRAILER = struct.Struct("<qqq8s")
INT64_DTYPE = np.dtype("<i8")


class TokenFileWriter:
    """Writes compressed documents to a stream, buffering roughly one shard of token ids."""

    def __init__(self, stream: pa.NativeFile, shard_tokens: int):
        self._stream = stream
        self._shard_tokens = shard_tokens
        self._waiting = np.empty(0, TOKEN_ID)
        self._shard_sizes = []
        self._doc_ids = []
        self._lengths = []

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ids, token counts and concatenated token ids."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._shard_tokens:
            self._write_shard()

    def finish(self) -> tuple[int, int, int]:
        """Finalize the file and return its first document id, last document id and token count."""
        if len(self._waiting):
            self._write_shard()
        doc_ids = np.concatenate(self._doc_ids)
        offsets = lengths_to_offsets(np.concatenate(self._lengths))
        index = np.concatenate(
            [lengths_to_offsets(self._shard_sizes), doc_ids, offsets]
        )
        self._stream.write(index.astype(INT64_DTYPE).tobytes())
        counts = self._shard_tokens, len(self._shard_sizes), len(doc_ids)
        self._stream.write(TRAILER.pack(*counts, MAGIC))
        return int(doc_ids[0]), int(doc_ids[-1]), int(offsets[-1])

    def _write_shard(self) -> None:
        token_ids, self._waiting = np.split(self._waiting, [self._shard_tokens])
        self._shard_sizes.append(
            self._stream.write(grammar.compress(token_ids).to_bytes())
        )


class TokenFileReader:
    """Reads a token file sequentially or by token range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - TRAILER.size
        trailer = file.read_at(TRAILER.size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        self._shard_tokens, num_shards, num_docs, _ = TRAILER.unpack(trailer)
        index_bytes = (num_shards + 2 * num_docs + 2) * INT64_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), INT64_DTYPE
        )
        sections = np.split(index, [num_shards + 1, num_shards + 1 + num_docs])
        self._directory, self.doc_ids, self.offsets = sections

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the shards that contain them."""
        shard_tokens = self._shard_tokens
        chunks = [
            self._shard(i).expand(
                max(start - i * shard_tokens, 0), stop - i * shard_tokens
            )
            for i in range(start // shard_tokens, -(-stop // shard_tokens))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *chunks])

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (doc ids, file-level token offsets, token ids)."""
        doc_start, buffer = 0, []
        for i in range(len(self._directory) - 1):
            buffer.append(self._shard(i).expand())
            doc_stop = (
                np.searchsorted(self.offsets, (i + 1) * self._shard_tokens, "right") - 1
            )
            if doc_stop > doc_start:
                offsets = self.offsets[doc_start : doc_stop + 1]
                token_ids, remainder = np.split(
                    np.concatenate(buffer), [offsets[-1] - offsets[0]]
                )
                yield self.doc_ids[doc_start:doc_stop], offsets, token_ids
                doc_start, buffer = doc_stop, [remainder]

    def _shard(self, shard_index: int) -> grammar.Grammar:
        start, stop = self._directory[shard_index : shard_index + 2]
        return grammar.Grammar.from_bytes(self._file.read_at(stop - start, start))
