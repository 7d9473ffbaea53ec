"""Byte-level BPE over whole texts, merged as padded integer matrices.

Each text is split by the vocabulary's pattern and each piece is encoded separately.
Pieces that a worker has not met yet are grouped by length into matrices of byte ids; in
every round each row merges its leftmost pair of lowest rank, and finished rows leave the
matrix.  Ids are packed as little-endian unsigned 32-bit integers, the layout that training
loaders map into memory (``numpy.frombuffer(ids, "<u4")``).
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.columns import with_batch_columns

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
KNOWN_PIECES = 250_000  # pieces a worker remembers before it starts afresh
LONG_PIECE = 512  # bytes; longer pieces are merged from a heap instead of a matrix
SEGMENT_CHARS = 1_000_000
_NONE = np.int64(1) << 40
# A blank between two non-blank characters always starts a new piece.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class Vocabulary:
    """Tokens by rank, and the rank of every mergeable pair in an open-addressing table."""

    def __init__(self, lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.split = regex.compile(pattern).findall
        self.tokens = {r: t for t, r in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.keys = np.empty(0, dtype=np.int64)

    def _index_pairs(self) -> None:
        """Fill the pair table; workers that only decode never need it."""
        ranks = {t: r for r, t in self.tokens.items()}
        self.width = np.int64(max(self.tokens) + 1)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = [
            (ranks[t[:i]] * int(self.width) + ranks[t[i:]], r)
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        keys, values = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        self.keys = np.full((1 << (64 - int(self.shift))) + 64, -1, dtype=np.int64)
        self.ranks = np.full(len(self.keys), _NONE, dtype=np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or _NONE where the two do not merge."""
        keys = np.where((left >= 0) & (right >= 0), left * self.width + right, -2)
        found = np.full(keys.shape, _NONE, dtype=np.int64)
        open_ = np.flatnonzero(keys >= 0)
        flat, out = keys.ravel(), found.ravel()
        slot = self._slot(flat[open_])
        while len(open_):
            held = self.keys[slot]
            hit = held == flat[open_]
            out[open_[hit]] = self.ranks[slot[hit]]
            more = ~hit & (held != -1)
            open_, slot = open_[more], (slot[more] + 1) % len(self.keys)
        return found

    def merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces of similar length; one row each, padded with -1."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.full((len(pieces), int(lengths.max())), -1, dtype=np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[
            np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ]
        rows, done = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            merging = best < _NONE
            for row, line in zip(rows[~merging].tolist(), ids[~merging].astype("<i4"), strict=True):
                done[row] = line[line >= 0].tobytes()
            rows, ids, at, best = rows[merging], ids[merging], at[merging], best[merging]
            if len(rows):
                column = np.arange(ids.shape[1] - 1)
                ids = np.where(column > at[:, None], ids[:, 1:], ids[:, :-1])
                ids[np.arange(len(rows)), at] = best
        return done

    def merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, from a heap of (rank, position)."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        at = np.flatnonzero(ranks < _NONE)
        heap = list(zip(ranks[at].tolist(), at.tolist(), strict=True))
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(piece)
        after, before, current = list(range(1, n + 1)), list(range(-1, n - 1)), [*ranks.tolist(), -1]
        cache: dict[tuple[int, int], int] = {}

        def renew(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = ids[i], ids[after[i]]
                if pair not in cache:
                    cache[pair] = int(self.pair_ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
                current[i] = cache[pair]
                if current[i] < _NONE:
                    heapq.heappush(heap, (current[i], i))
            elif i >= 0:
                current[i] = -1

        while heap:
            rank, i = heapq.heappop(heap)
            if current[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], current[gone], after[i] = rank, -1, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            renew(i)
            renew(before[i])
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, bucketed by length."""
        if not len(self.keys):
            self._index_pairs()
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if len(raw) > LONG_PIECE:
                self.known[piece] = self.merge_long(raw)
            else:
                buckets.setdefault((len(raw) - 1).bit_length() * 2 + (len(raw) & 1), []).append((piece, raw))
        for bucket in buckets.values():
            for i in range(0, len(bucket), 20_000):
                part = bucket[i : i + 20_000]
                self.known.update(zip([p for p, _ in part], self.merge_matrix([r for _, r in part]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; about SEGMENT_CHARS of them are held in pieces at once."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def flush() -> None:
            if len(self.known) > KNOWN_PIECES:
                self.known = {}
            self.learn(set().union(*(pieces for _, pieces in waiting)).difference(self.known))
            for i, pieces in waiting:
                out[i].append(b"".join(map(self.known.__getitem__, pieces)))
            waiting.clear()

        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = _SAFE_CUT.search(text, start + SEGMENT_CHARS)
                end = cut.start() if cut else len(text)
                waiting.append((i, self.split(text[start:end])))
                held, start = held + end - start, end
                if held >= SEGMENT_CHARS:
                    flush()
                    held = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> bytes | None:
        """The bytes behind packed ids; None if an id is not in the vocabulary."""
        try:
            return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        except KeyError:
            return None


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def rank_lines(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(df: DataFrame, ranks: bytes, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``token_ids``: the packed ids of each whole text (NULL and empty texts: no ids).

    Special tokens are ordinary text.  Other columns stay; a ``token_ids`` column is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        ids = _vocabulary(shared.value).encode(texts.to_pylist())
        return {"token_ids": pa.array(ids, pa.binary())}

    return with_batch_columns(df, text, compute, "token_ids binary", keep_text)


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes behind packed ids (NULL: no ids; an unknown id: NULL)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(packed: pa.Array) -> dict[str, pa.Array]:
        vocabulary = _vocabulary(shared.value)
        return {"decoded": pa.array([vocabulary.decode(x) for x in packed.to_pylist()], pa.binary())}

    return with_batch_columns(df, ids, compute, "decoded binary")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = rank_lines()
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, ranks, keep_text=False), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
