"""Byte-level BPE encoding and decoding of whole texts.

Distinct pieces of a batch are encoded together: pieces of similar length form a padded
matrix of token ids, one row each. In every round each row merges its leftmost pair of
lowest rank, found through a hashed table of pairs, and closes the gap; finished rows leave
the matrix. Tokens of recent pieces are kept until the task ends.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, gives_back_memory, read_documents, text_or_empty
from feedlens.llm.split_pieces import pieces

NONE = np.int32(1 << 30)
MAX_PIECES = 500_000
MATRIX_CELLS = 1 << 20
# A matrix round handles one merge per row, so longer pieces are merged from a heap.
LONGEST_ROW = 256
GROUP_CHARS = 1 << 21


class PairTable:
    """Ranks of token pairs in an open-addressing hash table, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        size = 1 << self.bits
        self.keys, self.ranks = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self.slot(keys), 0
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]], self.ranks[slots[free]] = keys[free], ranks[free]
            left = self.keys[slots] != keys
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & (size - 1)
            self.probes += 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NONE`` where the two do not merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return found


def token_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token in a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Codec(dict):
    """Token ids (as little-endian unsigned 32-bit integers) by piece."""

    def __init__(self, path: str):
        super().__init__()
        self.ids = token_ranks(path)
        self.of_byte = np.array([self.ids[bytes((b,))] for b in range(256)], np.int32)
        self.pairs = {(self.ids[t[:n]], self.ids[t[n:]]): rank for t, rank in self.ids.items()
                      for n in range(1, len(t)) if t[:n] in self.ids and t[n:] in self.ids}
        self.table = PairTable(self.pairs)

    def learn(self, new: list[str]) -> None:
        """Encode pieces that are not kept yet."""
        rest = []
        for piece in new:
            data = piece.encode()
            if (whole := self.ids.get(data)) is not None:
                self[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self[piece] = self.merge_long(data)
            else:
                rest.append((piece, data))
        rest.sort(key=lambda x: len(x[1]))
        at = 0
        while at < len(rest):
            end = at + max(1, MATRIX_CELLS // len(rest[at][1]))
            limit = len(rest[at][1]) * 5 // 4 + 2
            bucket = [x for x in rest[at:end] if len(x[1]) <= limit]
            self.merge_rows(bucket)
            at += len(bucket)

    def merge_rows(self, bucket: list[tuple[str, bytes]]) -> None:
        lengths = np.array([len(data) for _, data in bucket])
        width = int(lengths.max())
        padded = np.frombuffer(b"".join(data.ljust(width, b"\0") for _, data in bucket), np.uint8)
        ids = self.of_byte[padded.reshape(-1, width)]
        names = np.arange(len(bucket))
        columns = np.arange(width)
        ids[columns >= lengths[:, None]] = -1
        ranks = np.full(ids.shape, NONE, np.int32)
        inside = np.nonzero(columns[1:] < lengths[:, None])
        ranks[inside] = self.table.look_up(ids[inside], ids[:, 1:][inside])
        while True:
            best = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            rank = ranks[rows, best]
            done = rank == NONE
            if done.any():
                for name, row, n in zip(names[done], ids[done].astype("<u4"), lengths[done]):
                    self[bucket[name][0]] = row[:n].tobytes()
                keep = ~done
                if not keep.any():
                    return
                width = int(lengths[keep].max())
                ids, ranks, lengths, names = ids[keep, :width], ranks[keep, :width], lengths[keep], names[keep]
                best, rank, rows = best[keep], rank[keep], np.arange(len(ids))
            ids[rows, best] = rank
            source = np.arange(ids.shape[1]) + (np.arange(ids.shape[1]) > best[:, None])
            np.minimum(source, ids.shape[1] - 1, out=source)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            lengths = lengths - 1
            ids[rows[lengths < ids.shape[1]], lengths[lengths < ids.shape[1]]] = -1
            ranks[rows, lengths - 1] = NONE
            for at in (best - 1, best):
                near = np.flatnonzero((at >= 0) & (at + 1 < lengths))
                ranks[near, at[near]] = self.table.look_up(ids[near, at[near]], ids[near, at[near] + 1])

    def merge_long(self, data: bytes) -> bytes:
        """The same merges for one long piece, with a heap of pairs and links between tokens."""
        ids = self.of_byte[np.frombuffer(data, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := self.pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or self.pairs.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(ids) and (near := self.pairs.get((ids[a], ids[after[a]]))) is not None:
                    heapq.heappush(heap, (near, a))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        out, group, size = [], [], 0
        for n, text in enumerate(texts, 1):
            group.append(pieces(text))
            size += len(text)
            if size >= GROUP_CHARS or n == len(texts):
                if len(self) > MAX_PIECES:
                    self.clear()
                self.learn([x for x in set().union(*group) if x not in self])
                out += [b"".join(map(self.__getitem__, found)) for found in group]
                group, size = [], 0
        return out


def encoded(text: Column, ranks: str) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file, readable on every node. Null stays null; an empty
    text gives no ids. Special tokens are never made.
    """
    @gives_back_memory
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks)
        for texts in columns:
            known = texts.notna()
            out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
            out[known] = codec.encode(texts[known].tolist())
            yield out

    return F.pandas_udf(encode, "binary")(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that a column of ids from :func:`encoded` stands for; null stays null."""
    @gives_back_memory
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in token_ranks(ranks).items()}
        for column in columns:
            yield column.map(lambda x: None if x is None else decode_ids(x, tokens))

    return F.pandas_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` and ``n_tokens`` in place of any of these names.

    A null text counts as empty. Every row is kept, with all its other columns.
    """
    bound_batches(docs.sparkSession)
    return (docs.withColumn("ids", encoded(text_or_empty(text), ranks))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


def rank_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_codec_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report digests of both."""
    ranks = rank_file(tokenizer_dir)
    docs = encode_documents(read_documents(spark, tables_dir).select("doc_id", "text"), ranks)
    return docs.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
