"""Token ids of whole texts in compact files that any number of tasks can decode at once.

A static range asymmetric numeral system packs the ids to about their entropy.  Documents lie
in ascending order of their id.  Their ids form segments; each segment counts its own ids once,
and this frequency table is shared by all its blocks.  A block is coded on its own: LANES
interleaved coder states take turns, so that numpy handles LANES ids at a time.  A segment's
checkpoints tell where each block starts and what its checksum is, so a reader can begin at any
block and notices damage.

Layout of a folder: Parquet rows, one per segment, with ``part`` and ``seq`` (order of the
segments), ``first`` (ids before it in its part), ``ids`` and ``lengths`` of its documents,
``symbols`` and ``counts`` (the frequency table), ``checkpoints`` and the coded ``payload``.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from followtrack.llm.columns import slices
from followtrack.session import run_folder

END = 2  # closes every document
SEGMENT, BLOCK, LANES = 1 << 22, 1 << 18, 1024  # ids of a segment (at least one document), of a block, at a time
BITS = 20  # frequencies of a table add up to 2 ** BITS
LOW = np.uint64(1 << 31)  # states stay at or above it; 32 bits move at a time
PIECE = 4_000_000  # bytes of text that are encoded together
CACHED = 700_000  # encoded words that a worker remembers
_CUT = re.compile(r"(?<=\S)(?= \S)")
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~\n].*)?\Z", re.DOTALL)  # alone or before another sign
_CHECKPOINT = "array<struct<byte: long, tokens: long, crc32: long>>"


class Coder:
    """Codes blocks of ids with one frequency table: ``symbols`` and their scaled counts."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self.symbols = symbols
        self.counts = counts.astype(np.uint64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.limits = self.counts << np.uint64(63 - BITS)

    @classmethod
    def fitted(cls, ids: np.ndarray) -> Coder:
        """A table in which every occurring id has a share of at least 2 ** -BITS."""
        found = np.bincount(ids)
        symbols = np.flatnonzero(found)
        counts = 1 + np.floor(found[symbols] / len(ids) * ((1 << BITS) - len(symbols))).astype(np.int64)
        counts[counts.argmax()] += (1 << BITS) - counts.sum()
        return cls(symbols.astype(np.uint32), counts)

    def encode(self, places: np.ndarray) -> bytes:
        """Code a block, given as places in ``symbols``: the last states, then the words in the
        order in which the decoder needs them."""
        counts, starts, limits = self.counts[places], self.starts[places], self.limits[places]
        states, words = np.full(LANES, LOW), []
        for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
            turn = slice(at, at + LANES)
            count = counts[turn]
            state = states[: len(count)]
            full = state >= limits[turn]
            words.append(state[full].astype(np.uint32))
            state[full] >>= np.uint64(32)
            whole = state // count
            state += (whole << np.uint64(BITS)) - whole * count + starts[turn]
        return states.tobytes() + np.concatenate(words[::-1]).tobytes()

    def slots(self) -> np.ndarray:
        """Which symbol each of the 2 ** BITS values belongs to."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.counts.astype(np.int64))

    def decode(self, block: bytes, n: int, slots: np.ndarray) -> np.ndarray:
        """The ``n`` ids of a block."""
        states = np.frombuffer(block, np.uint64, LANES).copy()
        words = np.frombuffer(block, np.uint32, offset=8 * LANES).astype(np.uint64)
        places, used = np.empty(n, np.uint32), 0
        for at in range(0, n, LANES):
            state = states[: min(LANES, n - at)]
            value = state & np.uint64((1 << BITS) - 1)
            place = slots[value]
            places[at : at + len(state)] = place
            state >>= np.uint64(BITS)
            state *= self.counts[place]
            state += value - self.starts[place]
            short = np.flatnonzero(state < LOW)
            state[short] = (state[short] << np.uint64(32)) | words[used : used + len(short)]
            used += len(short)
        return self.symbols[places]


def pack(ids: np.ndarray) -> dict:
    """A segment's table, checkpoints and payload."""
    coder = Coder.fitted(ids)
    places = np.zeros(int(ids.max()) + 1, np.uint32)
    places[coder.symbols] = np.arange(len(coder.symbols))
    blocks = [coder.encode(places[ids[at : at + BLOCK]]) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])
    return {
        "symbols": coder.symbols.tobytes(), "counts": coder.counts.astype(np.uint32).tobytes(),
        "checkpoints": [{"byte": int(s), "tokens": min(BLOCK, len(ids) - i * BLOCK), "crc32": zlib.crc32(b)}
                        for i, (s, b) in enumerate(zip(starts, blocks))],
        "payload": b"".join(blocks),
    }


def unpack(row: dict) -> np.ndarray:
    """All ids of a segment; a block that fails its checksum raises ValueError."""
    coder = Coder(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["counts"], np.uint32))
    slots, marks, out = coder.slots(), row["checkpoints"], []
    for mark, end in zip(marks, [*(m["byte"] for m in marks[1:]), len(row["payload"])]):
        block = row["payload"][mark["byte"] : end]
        if zlib.crc32(block) != mark["crc32"]:
            raise ValueError(f"damaged block at byte {mark['byte']} of segment {row['seq']} in part {row['part']}")
        out.append(coder.decode(block, mark["tokens"], slots))
    return np.concatenate(out)


class WordCache:
    """Encodes texts with a tokenizer, each different word once as long as it is remembered.

    A blank between two other characters always starts a new word of the tokenizer, and so does a
    mark behind letters."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        # The tokenizer's model takes bytes as printable signs; those that aren't move up to 256 and on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        moved = iter(range(256, 512))
        self.signs = {b: b if b in shown else next(moved) for b in range(256)}
        self.letters: dict[str, bytes] = {}  # by run of letters without the blank before it
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by word without the blank before it

    @classmethod
    @lru_cache(maxsize=1)
    def shared(cls, path: str) -> WordCache:
        """One cache for all tasks of a Python worker."""
        return cls(path)

    def _encoded(self, texts: set[str]) -> dict[str, bytes]:
        """Ids of ``texts``, of which each may follow anything."""
        new = list(texts - self.parts.keys())
        for text, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.parts[text] = array("I", found.ids).tobytes()
        return self.parts

    def _one_word(self, letters: str) -> bytes:
        """Ids of a blank and ``letters``, which are a single word to the tokenizer."""
        ids = self.letters.get(letters)
        if ids is None:
            signs = f" {letters}".encode().decode("latin-1").translate(self.signs)
            ids = self.letters[letters] = array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()
        return ids

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other and each closed by ``end``, and how many each has.

        Arrow finds the different words of all texts; only these are looked up one by one."""
        for cache in (self.words, self.letters, self.parts):
            if len(cache) > CACHED:
                cache.clear()
        cut = pc.split_pattern(texts, " ")
        bounds, parts = cut.offsets.to_numpy(), cut.flatten()
        starts, coded = bounds[:-1], parts.dictionary_encode()
        places, different, first = coded.indices.to_numpy().copy(), coded.dictionary.to_pylist(), parts.take(pa.array(starts)).to_pylist()
        places[starts] = len(different) + np.arange(len(texts))  # no blank before the first word
        known = list(map(self.words.get, different))
        new = {different[i]: i for i, found in enumerate(known) if found is None}
        # Words beside further white space belong together with it: such texts are cut less finely.
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        loose = np.array([w[-1:].isspace() for w in first], bool) & (np.diff(bounds) > 1)
        if odd:
            is_odd = np.zeros(len(different) + len(texts), bool)
            is_odd[[new[w] for w in odd]] = True
            loose |= np.logical_or.reduceat(is_odd[places], starts)
        finely = {i: _CUT.split(texts[i].as_py()) for i in np.flatnonzero(loose).tolist()}
        split = {w: (m[1], m[2] or "") if (m := _LETTERS.match(w)) else ("", f" {w}") for w in new.keys() - odd}
        ids = self._encoded(set(first).union((rest for _, rest in split.values()), *finely.values()))
        for w, (letters, rest) in split.items():
            known[new[w]] = self.words[w] = self._one_word(letters) + ids[rest] if letters else ids[rest]
        opening = [b"".join(map(ids.__getitem__, finely[i])) if i in finely else ids[w] for i, w in enumerate(first)]
        none, close = len(different) + len(texts), len(different) + len(texts) + 1
        for i in finely:
            places[bounds[i] + 1 : bounds[i + 1]] = none
        table = pa.array([*known, *opening, b"", np.uint32(end).tobytes()], pa.large_binary())
        found = table.take(pa.array(np.insert(places, bounds[1:], close)))
        ends = np.frombuffer(found.buffers()[1], np.int64)[bounds[1:] + np.arange(1, len(texts) + 1)] // 4
        return np.frombuffer(found.buffers()[2], np.uint32, ends[-1]), np.diff(ends, prepend=0)


def write_tokens(df: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = END) -> None:
    """Encode every text of ``df`` with the tokenizer file ``tokenizer``, append the id ``end`` and
    write the ids to ``folder`` in ascending order of ``id``.

    NULL and empty texts consist of the end alone.  Rows without id come first; rows that repeat
    an id are all written, next to each other.  Other columns of ``df`` are not written.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text")).orderBy("id")
    id_type = rows.schema["id"].dataType
    schema = StructType([
        *StructType.fromDDL("part int, seq long, first long").fields,
        StructField("ids", ArrayType(id_type)), StructField("lengths", ArrayType(LongType())),
        StructField("symbols", BinaryType()), StructField("counts", BinaryType()),
        *StructType.fromDDL(f"checkpoints {_CHECKPOINT}").fields, StructField("payload", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seq, first = WordCache.shared(tokenizer), TaskContext.get().partitionId(), 0, 0
        names, lengths, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "seq": seq, "first": first, "ids": names, "lengths": lengths, **pack(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            arrow = _arrow_schema(batch.schema.field(0).type)
            for piece in slices(batch, PIECE):
                ids, counts = words.encode(pc.fill_null(piece.column(1), ""), end)
                ends, own, done = np.cumsum(counts), piece.column(0).to_pylist(), 0
                while done < len(own):
                    before = int(ends[done - 1]) if done else 0
                    # A segment closes with the document that fills it.
                    until = min(len(own), int(np.searchsorted(ends, before + SEGMENT - size)) + 1)
                    names += own[done:until]
                    lengths += counts[done:until].tolist()
                    held.append(ids[before : ends[until - 1]])
                    size, done = size + len(held[-1]), until
                    if size >= SEGMENT:
                        yield segment()
                        names, lengths, held, seq, first, size = [], [], [], seq + 1, first + size, 0
        if held:
            yield segment()

    rows.mapInArrow(encode, schema).write.parquet(folder)


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    mark = pa.struct([("byte", pa.int64()), ("tokens", pa.int64()), ("crc32", pa.int64())])
    return pa.schema([
        ("part", pa.int32()), ("seq", pa.int64()), ("first", pa.int64()), ("ids", pa.list_(id_type)),
        ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("counts", pa.binary()),
        ("checkpoints", pa.list_(mark)), ("payload", pa.binary())])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, token_ids) of every document in ``folder``: the ids before it, their
    number with the end, and the ids as packed unsigned 32-bit integers."""
    segments = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row per written part
        segments.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    schema = StructType([StructField("id", segments.schema["ids"].dataType.elementType),
                         *StructType.fromDDL("start long, n_tokens long, token_ids binary").fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw, lengths = unpack(row).tobytes(), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                ids = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[i].values, pa.array(row["offset"] + row["first"] + ends - lengths),
                    pa.array(lengths), pa.array(ids, pa.binary())], names=schema.names)

    return segments.join(F.broadcast(parts), "part").mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents and read them back: place, number and checksum of each
    document's ids.  ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    folder = run_folder(spark, "token_files")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), folder,
                 tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
