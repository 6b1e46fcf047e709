"""Token counts of whole texts by a transducer compiled from a byte-level BPE vocabulary.

Within a piece (see ``split_pieces``) the tokens of a prefix are the tokens of some shorter
prefix and one more token, and which one can be told from pairs of neighbours alone. So a
left-to-right reader needs to remember only the positions at which a vocabulary entry may
still be under way, with the last token and the relative token count at each. There are
finitely many such memories; they are the states. Once all open positions agree on the
tokens before them, those can no longer change and their number is emitted on the transition.
States are compiled when a text first reaches them and kept in the worker process.

Texts are cut into chunks, which tasks count independently. A chunk's map says what it does
to the piece left open before it: ``head`` finishes that piece, ``count`` tokens follow, and
``tail`` is left open. Maps of neighbours compose into one, in any grouping, so a scan that
joins neighbours pairwise yields the count of the text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, read_documents, text_or_empty
from feedlens.llm.split_pieces import byte_letters, pieces

CHUNK_CHARS = 1 << 18
TOKEN_LIMIT = 512
# What one worker keeps of compiled states and counted pieces before it starts afresh.
MAX_STATES = 150_000
MAX_PIECES = 1_000_000

# A piece always starts at a space that follows other text.
PIECE_START = re.compile(r"(?<=\S) ")


class State(NamedTuple):
    """``read``: the bytes since the first open position; ``opened``: for each open position
    its offset in ``read``, the last token before it and the tokens counted up to it."""

    read: bytes
    opened: tuple[tuple[int, bytes, int], ...]


START = State(b"", ((0, b"", 0),))


class Transducer:
    """Counts the tokens of pieces; states and transitions are made on first use."""

    def __init__(self, tokens: set[bytes], ranks: dict[tuple[bytes, bytes], int]):
        self.tokens, self.ranks = tokens, ranks
        self.unfinished = {t[:n] for t in tokens for n in range(1, len(t))}
        # The rank and halves of every token of more than one byte.
        self.made = {a + b: (rank, a, b) for (a, b), rank in ranks.items()}
        since = {bytes((b,)): -1 for b in range(256)} | {t: rank for t, (rank, _, _) in self.made.items()}
        # Whether each token is made in one way only, and after its halves.
        self.ordered = len(self.made) == len(ranks) and all(
            max(since.get(a, rank), since.get(b, rank)) < rank for (a, b), rank in ranks.items())
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[State, int] = {START: 0}
        self.states = [START]
        self.last = [0]
        self.moves: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short byte string, by merging its lowest-ranked pair again and again."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether no merge crosses from one token into the next before both are complete.

        Takes back the merges at their common border from the last to the first. A pair across
        the border would have been merged if it ranks before the merge just taken back; of
        equal ranks the left one comes first.
        """
        made, ranks = self.made, self.ranks
        while True:
            left, right = made.get(a), made.get(b)
            if left and (not right or left[0] > right[0]):
                before, a = left[0], left[2]
            elif right:
                before, b = right[0] + 1, right[1]
            else:
                return True
            if ranks.get((a, b), before) < before:
                return False

    def whole(self, token: bytes) -> bool:
        """Whether merging the bytes of a token gives the token."""
        if (known := self.neighbours.get((b"", token))) is None:
            if not self.ordered:
                known = self.merged(token) == [token]
            elif made := self.made.get(token):
                known = self.whole(made[1]) and self.whole(made[2]) and self.apart(made[1], made[2])
            else:
                known = True
            self.neighbours[b"", token] = known
        return known

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether the two can be neighbours: merging their joint text gives just them."""
        if not before:
            return self.whole(token)
        if (known := self.neighbours.get((before, token))) is None:
            if self.ordered:
                known = (before, token) not in self.ranks and self.whole(token) and self.apart(before, token)
            else:
                known = self.merged(before + token) == [before, token]
            self.neighbours[before, token] = known
        return known

    def compile(self, number: int, byte: int) -> tuple[int, int]:
        """The next state after one more byte, and the tokens that are now settled."""
        read, opened = self.states[number]
        read += bytes((byte,))
        token, still_open = None, []
        for position in opened:
            at, before, n = position
            part = read[at:]
            if token is None and part in self.tokens and self.fits(before, part):
                token, count = part, n + 1
            if part in self.unfinished:
                still_open.append(position)
        still_open.append((len(read), token, count))
        first, settled = still_open[0][0], min([n for _, _, n in still_open])
        following = State(read[first:], tuple([(at - first, before, n - settled) for at, before, n in still_open]))
        if (target := self.numbers.get(following)) is None:
            target = self.numbers[following] = len(self.states)
            self.states.append(following)
            self.last.append(following.opened[-1][2])
        move = self.moves[number << 8 | byte] = target, settled
        return move

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.clear()
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, settled = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += settled
        return total + self.last[state]


class ChunkMap(NamedTuple):
    """What a chunk does to an open piece; ``count`` is None if it holds no sure piece start,
    and ``head`` is then the whole chunk."""

    head: str
    count: int | None
    tail: str


class Counter(dict):
    """Token counts by piece, and from them those of chunks and texts."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        as_bytes = lambda text: bytes(letters[x] for x in text)
        special = [x["content"] for x in stored["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        pairs = [x.split(" ") if isinstance(x, str) else x for x in stored["model"]["merges"]]
        ranks = {(as_bytes(a), as_bytes(b)): n for n, (a, b) in enumerate(pairs)}
        tokens = {bytes((b,)) for b in range(256)} | {a + b for a, b in ranks}
        self.transducer = Transducer(tokens, ranks)

    def __missing__(self, piece: str) -> int:
        count = self.transducer.count(piece.encode())
        if len(self) >= MAX_PIECES:
            self.clear()
        if len(piece) < 64:
            self[piece] = count
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a text; one for each special string in it."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(sum(map(self.__getitem__, pieces(x))) for x in parts)
        return sum(map(self.__getitem__, pieces(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = PIECE_START.search(chunk, 1)
        if not first:
            return ChunkMap(chunk, None, "")
        last = max(first.start(), self.last_start(chunk))
        return ChunkMap(chunk[:first.start()], self.tokens(chunk[first.start():last]), chunk[last:])

    @staticmethod
    def last_start(chunk: str) -> int:
        at = chunk.rfind(" ")
        while at > 0 and chunk[at - 1].isspace():
            at = chunk.rfind(" ", 0, at)
        return at

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None and b.count is None:
            return ChunkMap(a.head + b.head, None, "")
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.tokens(a.tail + b.head) + b.count, b.tail)

    def scan(self, maps: list[ChunkMap]) -> int:
        """Compose neighbours pairwise until one map is left, and apply it to no open piece."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.tokens(head) + (count or 0) + self.tokens(tail)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of every row of ``docs``, a null text counting as empty.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json``, readable on every
    node. Repeated rows and null keys keep a row each. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        text_or_empty(text).alias("text"))
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.char_length("text"), F.lit(1)) - 1) / CHUNK_CHARS))
    chunks = (whole.withColumn("chunks", F.char_length("text") > CHUNK_CHARS)
              .withColumn("chunk", F.explode(starts))
              .select("row", "key", "chunk", "chunks",
                      F.when(F.col("chunks"), F.expr(f"substring(text, int(chunk * {CHUNK_CHARS} + 1), {CHUNK_CHARS})"))
                      .otherwise(F.col("text")).alias("text")))

    def summarise(batches):
        count = counter(vocabulary)
        for batch in batches:
            maps = [count.chunk_map(t) if several else ChunkMap("", count.tokens(t), "")
                    for t, several in zip(batch.text, batch.chunks)]
            sizes = [len(t.encode()) for t in batch.text]
            yield pd.concat([batch[["row", "key", "chunk"]], pd.DataFrame(maps, columns=ChunkMap._fields)
                             .astype({"count": "Int64"})], axis=1).assign(bytes=sizes)

    kind = docs.schema[key].dataType.simpleString()
    maps = chunks.mapInPandas(
        summarise, f"row long, key {kind}, chunk long, head string, count long, tail string, bytes long")
    joined = maps.groupBy("row").agg(
        F.first("key").alias("key"), F.sum("bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("chunk", "head", "count", "tail"))).alias("maps"))

    @F.pandas_udf("long")
    def scanned(column: pd.Series) -> pd.Series:
        count = counter(vocabulary)
        return column.map(lambda maps: count.scan(
            [ChunkMap(x["head"], None if pd.isna(x["count"]) else int(x["count"]), x["tail"]) for x in maps]))

    return joined.select(F.col("key").alias(key), "n_bytes", scanned("maps").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's window."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
