"""Benchmark items inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, case and
punctuation go.  Windows of five template words are hashed and joined with those of the
benchmark.  A document leaks an item if it holds at least 80 % of the item's windows and its
values fill the item's slots consistently: the same value in the item is the same value in
the document.  Names are told by their capitals, so windows of the plain lower-case words are
compared too: a document that holds 80 % of these, and every number and name of the item among
them, leaks the item in whatever case.  Everything runs as Spark expressions, joins and
combinable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.session import checkpoint_root

WINDOW = 5
COVERAGE = 0.8
BROADCAST_ROWS = 2_000_000  # up to this many small rows go to every executor; more are shuffled
# Units of measure and currency that may follow a number.
UNITS = (
    "mm|cm|km|m|mg|kg|g|lb|lbs|oz|ml|l|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
    "miles?|feet|foot|inch|inches|meters?|metres?|litres?|liters?|grams?|pounds?|dollars?|euros?|cents?|percent"
)
_NUMBER, _UNIT, _NAME = "\ue000", "\ue001", "\ue002"  # private-use characters
# Possessive repetition keeps no state per word or number, and a value starts only where its
# first number does, so that runs may have any length.
_VALUE = r"(?<!\d)(?<!\d[.,:/])\d++(?:[.,:/]\d++)*+"
# A name is a run of capitalised words inside a sentence.
_INSIDE = r"(?<=[\p{Ll}\p{N},;:] )"
_NAMES = rf"{_INSIDE}\p{{Lu}}[\p{{L}}'’-]*+(?: \p{{Lu}}[\p{{L}}'’-]*+)*+"
_SLOTS = rf"{_VALUE}|{_NAMES}|(?<=\d ?)(?:{UNITS})\b"


def template(text: Column) -> Column:
    """Lower-case words of ``text`` with typed placeholders; no words for NULL."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), _NAMES, f" {_NAME} ")
    marked = F.regexp_replace(marked, rf"{_VALUE}(?: ?(?:{UNITS})\b)", f" {_NUMBER} {_UNIT} ")
    marked = F.regexp_replace(marked, _VALUE, f" {_NUMBER} ")
    words = F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}{_NUMBER}{_UNIT}{_NAME}]+")
    return F.array_remove(words, "")


def plain_words(text: Column) -> Column:
    """Lower-case words and numbers of ``text`` as they are; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def fixed_words(text: Column) -> Column:
    """Places among ``plain_words`` of the numbers and of the words of names."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), rf"{_INSIDE}(?=\p{{Lu}})", _NAME)
    words = F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME}]+"), "")
    return F.array_compact(F.transform(words, lambda w, i: F.when(w.rlike(rf"{_NAME}|\p{{N}}"), i)))


def slot_values(text: Column) -> Column:
    """The values behind the placeholders of ``template``, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SLOTS), F.lit(0))


def slots(words: Column, text: Column) -> Column:
    """(at, value) of every placeholder among the ``words`` of ``text``'s template."""
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(_NUMBER, _UNIT, _NAME), i)))
    return F.arrays_zip(places.alias("at"), slot_values(text).alias("value"))


def windows(words: Column) -> Column:
    """Hash of every run of five words; fewer words are one run, no words none."""
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))


def _sized(df: DataFrame) -> DataFrame:
    """A stored table, sent to every executor if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _covered() -> Column:
    """The slots of ``item_slots`` that lie in windows found at the usual distance ``start``.
    There the document has a placeholder of the same kind in the same place."""
    placed = F.filter("windows", lambda w: w["start"] == F.col("start"))
    return F.filter("item_slots", lambda s: F.exists(
        placed, lambda w: s["at"].between(w["item_at"], w["item_at"] + (WINDOW - 1))))


def _stretches() -> Column:
    """The stretches of a document that a window found at distance ``start`` counts for: all of
    it, and two overlapping rows of stretches as long as the item.  Each copy of the item, also
    with some words put in, lies in a stretch without another copy."""
    length = F.col("n") + (WINDOW - 1)
    near = [F.floor((2 * F.col("start") + i * length) / (2 * length)) * 2 + i for i in (0, 1)]
    return F.array(F.lit(None).cast("long"), *near)


def _word_for_word(plain: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of which documents hold enough windows of plain words in one place, in any case,
    with every number and name among them."""
    read = (
        benchmark.where("item_id is not null").dropDuplicates(["item_id"])
        .select("item_id", plain_words(F.col("text")).alias("words"), fixed_words(F.col("text")).alias("fixed"))
        .select("item_id", "fixed", windows(F.col("words")).alias("hashes")).checkpoint()
    )
    known = read.select("item_id", F.size("hashes").alias("n"), F.posexplode("hashes").alias("item_at", "hash")).checkpoint()
    kept = F.forall("fixed", lambda at: F.exists("places", lambda w: at.between(w, w + (WINDOW - 1))))
    return (
        plain.select("id", plain_words(F.col("text")).alias("words"))
        .select("id", F.posexplode(windows(F.col("words"))).alias("at", "hash"))
        .join(_sized(known), "hash")
        .select("id", "item_id", "n", "item_at", (F.col("at") - F.col("item_at")).alias("start"))
        .select("id", "item_id", "n", "item_at", F.explode(F.slice(_stretches(), 2, 2)).alias("stretch")).distinct()
        .groupBy("id", "item_id", "n", "stretch").agg(
            F.count(F.lit(1)).alias("held"), F.collect_list("item_at").alias("places"))  # one per window of the item
        .where(F.col("held") >= COVERAGE * F.col("n"))
        .join(read.select("item_id", "fixed"), "item_id").where(kept)
        .select("id", "item_id", (F.col("held") / F.col("n")).alias("coverage"), (F.col("held") == F.col("n")).alias("verbatim_slots"))
    )


def leaks(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, item_id, coverage, verbatim_slots) for each item of ``benchmark`` (item_id, text)
    that a document of ``df`` holds.

    verbatim_slots tells whether all values equal the item's own; where names are in another case,
    only a whole copy tells.  Rows without id, and texts that are NULL or without words, leak
    nothing; rows that repeat an id count as one document.
    """
    checkpoint_root(df.sparkSession)
    plain = df.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    items = (
        benchmark.where("item_id is not null").dropDuplicates(["item_id"])
        .select("item_id", template(F.col("text")).alias("item_words"), F.col("text"))
        .withColumn("item_slots", slots(F.col("item_words"), F.col("text")))
        .withColumn("hashes", windows(F.col("item_words"))).drop("text").where("size(hashes) > 0").checkpoint()
    )
    # A window of placeholders only would meet every table of numbers.
    telling = F.transform(F.sequence(F.lit(1), F.size("hashes")), lambda i: F.when(F.exists(
        F.slice("item_words", i, WINDOW), lambda w: ~w.isin(_NUMBER, _UNIT, _NAME)), F.get("hashes", i - 1)))
    searched = (
        items.select("item_id", telling.alias("hashes"))
        .select("item_id", F.size(F.array_compact("hashes")).alias("n"), F.posexplode("hashes").alias("item_at", "hash"))
        .where("hash is not null").checkpoint()
    )
    found = (
        plain.select("id", template(F.col("text")).alias("words"))
        .select("id", F.posexplode(windows(F.col("words"))).alias("at", "hash"))
        .join(_sized(searched), "hash")
        .select("id", "item_id", "n", "item_at", (F.col("at") - F.col("item_at")).alias("start"))
        .select("*", F.explode(_stretches()).alias("stretch"))
        .groupBy("id", "item_id", "n", "stretch", "item_at").agg(F.min("start").alias("start"))
        .groupBy("id", "item_id", "n", "stretch").agg(
            F.count(F.lit(1)).alias("held"), F.mode("start", True).alias("start"),
            F.collect_list(F.struct("start", "item_at")).alias("windows"))  # one per window of the item
        .where(F.col("held") >= COVERAGE * F.col("n"))
        .join(items.select("item_id", "item_slots"), "item_id")
        .select("id", "item_id", (F.col("held") / F.col("n")).alias("coverage"), _covered().alias("covered"), "start")
        .groupBy("id", "item_id", "start", "covered").agg(F.max("coverage").alias("coverage")).checkpoint()
    )
    # Only items with slots need a second look at the document, for the values in the same places.
    sought = found.where("size(covered) > 0")
    own = (
        plain.join(_sized(sought.select("id").distinct()), "id", "left_semi")
        .select("id", F.xxhash64("text").alias("version"), F.explode(slots(template(F.col("text")), F.col("text"))).alias("own"))
        .select("id", "version", F.col("own.at").alias("place"), F.col("own.value").alias("own_value"))
    )
    pair = F.struct("place", "item_value", "own_value")
    filled = (
        sought.select("id", "item_id", "start", "coverage", F.size("covered").alias("n_slots"), F.explode("covered").alias("slot"))
        .select("*", (F.col("slot.at") + F.col("start")).alias("place"), F.col("slot.value").alias("item_value"))
        .join(own, ["id", "place"])
        .groupBy("id", "item_id", "start", "coverage", "n_slots", "version").agg(F.collect_set(pair).alias("pairs"))  # one per slot
        .where(F.size("pairs") == F.col("n_slots"))
        .where(F.size(F.array_distinct(F.arrays_zip("pairs.item_value", "pairs.own_value")))
               == F.size(F.array_distinct("pairs.item_value")))
        .select("id", "item_id", "coverage", F.forall("pairs", lambda p: p["item_value"] == p["own_value"]).alias("verbatim_slots"))
    )
    return (
        found.where("size(covered) = 0").select("id", "item_id", "coverage", F.lit(True).alias("verbatim_slots"))
        .union(filled).union(_word_for_word(plain, benchmark))
        .groupBy("id", "item_id").agg(F.max("coverage").alias("coverage"), F.bool_or("verbatim_slots").alias("verbatim_slots"))
        .withColumnRenamed("id", id)
    )


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
