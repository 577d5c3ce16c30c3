"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pre-tokens, and each pre-token is encoded on its own. Lookup has two tiers. A minimal
perfect hash over the vocabulary resolves pre-tokens that are one token; every other pre-token is merged pair by
pair, lowest rank first, with a heap of candidate pairs over a linked list of byte ranges, which stays near linear
on very long pre-tokens.

Rows are independent, so the operator is one pass without a shuffle. A null text encodes as an empty one; other
columns, whatever their names, pass through unless an output column takes their place.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: How a text is split before merging. White space is named by its Unicode property, since `\s` also matches four
#: control characters in Python.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_ID = np.dtype("<u4")


def read_ranks(path: str | None = None) -> list[bytes]:
    """The token bytes by id. path: a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: the ranks have gaps")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash from each token to its id: as many slots as tokens, none shared.

    Tokens fall into small buckets. Largest first, each bucket gets the first seed that sends all of its tokens to
    free slots; a bucket of one token stores its slot directly, as a negative number.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.size = tokens, len(tokens)
        buckets: list[list[int]] = [[] for _ in range(self.size // 3 + 1)]
        for i, token in enumerate(tokens):
            buckets[xxhash.xxh3_64_intdigest(token) % len(buckets)].append(i)
        self.seeds, self.ids = [0] * len(buckets), [-1] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            members = buckets[b]
            if len(members) < 2:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size for i in members}
                if len(slots) == len(members) and all(self.ids[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for i in members:
                self.ids[xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size] = i
        free = (slot for slot, i in enumerate(self.ids) if i < 0)
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(free)
                self.seeds[b], self.ids[slot] = -1 - slot, buckets[b][0]

    def get(self, token: bytes) -> int:
        """The token's id, or -1 if it isn't in the vocabulary."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % len(self.seeds)]
        i = self.ids[-1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % self.size]
        return i if self.tokens[i] == token else -1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token that is no single token."""
    n = len(piece)
    rank = ranks.get
    ends = list(range(1, n + 2))  # of the part that begins at each index; 0 once it is part of its left neighbour
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = ends[i]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[i], ends[middle] = end, 0
        if end < n:
            before[end] = i
            if (r := rank(piece[i : ends[end]])) is not None:
                heappush(heap, (r, i, ends[end]))
        left = before[i]
        if left >= 0 and (r := rank(piece[left:end])) is not None:
            heappush(heap, (r, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class Encoder(dict):
    """Encodes and decodes texts, and remembers the packed ids of up to `remembered` words.

    A word is what stands between two single spaces, with the space before it: no pre-token reaches across such a
    place. It is kept with the process, so that later partitions start with what earlier ones have learned.
    """

    def __init__(self, whole: PerfectHash, remembered: int = 800_000):
        super().__init__()
        self.whole, self.remembered = whole, remembered
        self.ranks = {token: i for i, token in enumerate(whole.tokens)}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _WhiteSpaceRun
        packed = self._encode(" " + word)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in SPLIT.findall(text):
            raw = piece.encode("utf-8", "surrogatepass")
            i = self.whole.get(raw)
            if i >= 0:
                ids.append(i)
            else:
                ids += merge(raw, self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self) > self.remembered:
            self.clear()
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _WhiteSpaceRun:
            return self._encode(text)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.whole.tokens.__getitem__, np.frombuffer(packed, _ID).tolist()))


class _WhiteSpaceRun(Exception):
    """A space beside other white space or at an end of the text, where splitting depends on what follows."""


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """Add token_ids (array of int) and n_tokens (long) to each document."""
    encoder = _encoder(docs, ranks_path)

    def encode(value: str | None) -> tuple[np.ndarray, int]:
        ids = np.frombuffer(encoder.value.encode(value or ""), _ID)
        return ids.astype("i4"), len(ids)

    return _map_values(docs, text, {"token_ids": T.ArrayType(T.IntegerType()), "n_tokens": T.LongType()}, encode)


def count_tokens(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """Add n_tokens (long), the encoded length of each document."""
    encoder = _encoder(docs, ranks_path)
    length = lambda value: (len(encoder.value.encode(value or "")) // _ID.itemsize,)
    return _map_values(docs, text, {"n_tokens": T.LongType()}, length)


def digest_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and add the digests of both to the document.

    Adds n_tokens (long), ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and decoded_sha256 (of
    the decoded bytes, so equal to the digest of the text's UTF-8 bytes), without shipping the ids themselves.
    """
    encoder = _encoder(docs, ranks_path)

    def digest(value: str | None) -> tuple[int, str, str]:
        packed = encoder.value.encode(value or "")
        decoded = encoder.value.decode(packed)
        return len(packed) // _ID.itemsize, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

    added = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return _map_values(docs, text, added, digest)


def decode_documents(docs: DataFrame, ranks_path: str | None = None, token_ids: str = "token_ids") -> DataFrame:
    """Add decoded (binary) to each row: the bytes that its token ids stand for; none for null."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    decode = lambda ids: (b"".join(map(tokens.value.__getitem__, ids or ())),)
    return _map_values(docs, token_ids, {"decoded": T.BinaryType()}, decode)


def _encoder(docs: DataFrame, ranks_path: str | None) -> Broadcast[Encoder]:
    return docs.sparkSession.sparkContext.broadcast(Encoder(PerfectHash(read_ranks(ranks_path))))


def _map_values(docs: DataFrame, column: str, added: dict[str, T.DataType], function: Callable) -> DataFrame:
    """Append columns computed from one column, in place of columns whose names differ at most in case."""
    kept = [name for name in docs.columns if name.lower() not in added]
    source = docs.select(*(F.col(f"`{name}`") for name in kept), F.col(column).alias("\0value"))
    schema = T.StructType([*source.schema.fields[:-1], *(T.StructField(*field) for field in added.items())])
    types = [field.type for field in to_arrow_schema(T.StructType(schema.fields[len(kept) :]))]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*map(function, batch.column(len(kept)).to_pylist()), strict=True)
            arrays = [pa.array(values, kind) for values, kind in zip_longest(rows, types, fillvalue=())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=schema.names)

    return source.mapInArrow(extend, schema)
