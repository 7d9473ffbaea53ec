"""Fingerprints that tell how far two versions of a text differ: invertible Bloom lookup
sketches over the digests of a text's sentences and paragraphs.

Each digest is folded into three cells of a sketch.  Subtracting two sketches cancels what
both texts hold; peeling then recovers the digests that differ, cell by cell, from cells that
hold a single one.  Digests check themselves: their low bits are a hash of the others.  If a
sketch is too small for the difference, the next attempt deals the digests to groups with a
sketch each, and then enlarges those.  All of it is Spark expressions on arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.operators.ordering import with_position

CELLS = 24  # of the fingerprint itself
RETRIES = (30, 60, 120)  # cells of each group's sketch in later attempts
GROUP = 8  # digests of one text that a group holds on average
ROUNDS = 7
_CHECK_BITS = 24
_END = r"(?<=[.!?])\s+|\n"
_BLANKS = " \t\r\f\x0b"
LONG = 240  # characters from which a sentence is cut further,
CUT = 12  # behind one word in so many


def digests(text: Column) -> Column:
    """Distinct digests of the sentences of each paragraph; none for NULL or blank texts.

    Long sentences are cut behind words that their hash picks, so that equal stretches give equal
    digests wherever they stand, also in texts without any full stop."""
    sentences = F.transform(F.split(F.coalesce(text, F.lit("")), _END), lambda p: F.trim(p, F.lit(_BLANKS)))

    def pieces(p: Column) -> Column:
        marked = F.transform(F.split(p, " "), lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(CUT)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        return F.split(F.array_join(marked, " "), "\n ?")

    parts = F.flatten(F.transform(sentences, lambda p: F.when(F.length(p) > LONG, pieces(p)).otherwise(F.array(p))))
    return F.array_distinct(F.transform(F.array_remove(parts, ""), lambda p: _checked(F.xxhash64(p))))


def _checked(x: Column) -> Column:
    """The upper bits of ``x`` followed by a hash of them."""
    body = F.shiftleft(F.shiftright(x, _CHECK_BITS), _CHECK_BITS)
    return body.bitwiseOR(F.shiftrightunsigned(F.xxhash64(body), 64 - _CHECK_BITS))


def _cell(key: Column, third: int, cells: int) -> Column:
    """Index of the cell of ``key`` in the first, second or last third of a sketch."""
    return (F.pmod(F.shiftright(key, _CHECK_BITS + 13 * third), F.lit(cells // 3)) + third * (cells // 3)).cast("int")


def _fold(keys: Column, start: Column, cells: int) -> Column:
    """``start`` with every key folded into, or taken out of, its three cells."""
    placed = F.transform(keys, lambda key: F.struct(key.alias("key"), *[_cell(key, i, cells).alias(f"c{i}") for i in range(3)]))
    return F.aggregate(placed, start, lambda sketch, p: F.transform(
        sketch, lambda value, i: F.when((i == p["c0"]) | (i == p["c1"]) | (i == p["c2"]), value.bitwiseXOR(p["key"])).otherwise(value)))


def sketch(keys: Column, cells: int = CELLS) -> Column:
    return _fold(keys, F.array_repeat(F.lit(0).cast("long"), cells), cells)


def peeled(difference: Column, cells: int) -> Column:
    """Number of digests recovered from a difference of sketches; NULL if some remain."""
    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))

    def round_(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (c == _checked(c))))
        return F.struct(_fold(single, state["cells"], cells).alias("cells"), (state["found"] + F.size(single)).alias("found"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_,
        lambda state: F.when(F.forall(state["cells"], lambda c: c == 0), state["found"]))


def _by_groups(a: Column, b: Column) -> Column:
    """Size of the difference, recovered group by group with growing sketches."""
    groups = F.greatest(F.lit(1), F.ceil(F.greatest(F.size(a), F.size(b)) / GROUP))

    def one(total: Column, group: Column) -> Column:
        own = lambda keys: F.filter(keys, lambda k: F.pmod(F.shiftright(k, 40), groups) + 1 == group)
        attempts = [peeled(_fold(own(b), sketch(own(a), n), n), n) for n in RETRIES]
        # Two digests that share all cells even in the largest sketch are compared directly.
        last = F.size(F.array_except(own(a), own(b))) + F.size(F.array_except(own(b), own(a)))
        return total + F.coalesce(*attempts, last)

    return F.aggregate(F.sequence(F.lit(1).cast("long"), groups), F.lit(0), one)


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Share of digests that two texts have in common (0 to 1; 1 for two texts without any),
    from their digests and fingerprint sketches."""
    difference = F.zip_with(sketch_a, sketch_b, lambda x, y: x.bitwiseXOR(y))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(peeled(difference, CELLS), _by_groups(a, b)) / total)


def as_text(keys: Column, cells: Column) -> Column:
    """A fingerprint as hexadecimal text: the number of digests, a colon and the sketch."""
    return F.concat(F.lower(F.hex(F.size(keys))), F.lit(":"), F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), ""))


def with_next(df: DataFrame, *columns: Column) -> DataFrame:
    """Documents (doc_id, text) with ``next``: ``columns`` and the start (``moved``, as many characters
    as a quarter of the text) of the document that follows in order of doc_id; after the last comes
    the first.  Rows that repeat an id are one document; rows without id have no place in the order
    and are left out."""
    unique = df.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"])
    placed = with_position(unique.select("doc_id", F.length("text").alias("n")), [F.asc("doc_id")])
    n = placed.count()
    before = placed.select(
        F.col("doc_id").alias("previous_id"), F.floor(F.col("n") / 4).cast("int").alias("moved"),
        (F.col("position") % max(n, 1) + 1).alias("position"))
    order = placed.join(before, "position").select("doc_id", "previous_id", "moved").checkpoint()
    read = unique.select("*", *columns).join(order, "doc_id")
    names = [c for c in read.columns if c not in ("doc_id", "text", "previous_id", "moved")]
    # Only the start of a text goes to the document before it, never all of it.
    following = read.select(F.col("previous_id").alias("doc_id"), F.struct(F.left("text", "moved").alias("moved"), *names).alias("next"))
    return read.drop("previous_id", "moved").join(following, "doc_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last quarter is replaced
    by the start of the next document, and how alike they and the next document are."""
    own = digests(F.coalesce("text", F.lit("")))
    rows = with_next(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), own.alias("own"))
    n = F.length("text")
    read = (
        rows.withColumn("edited_text", F.concat(F.left("text", n - F.floor(n / 4).cast("int")), "next.moved"))
        .select("doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited_text"), 256).alias("edited_sha256"),
                "own", F.col("next.own").alias("following"), digests(F.col("edited_text")).alias("edited"))
        .select("*", *[sketch(F.col(name)).alias(f"{name}_cells") for name in ("own", "edited", "following")])
    )
    return read.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own"), F.col("own_cells")).alias("fingerprint"),
        as_text(F.col("edited"), F.col("edited_cells")).alias("edited_fingerprint"),
        *[likeness(F.col("own"), F.col(other), F.col("own_cells"), F.col(f"{other}_cells")).alias(name)
          for name, other in (("near_edited", "edited"), ("near_next", "following"))])
