"""Benchmark leaks: planted passages, other values in the slots, and odd rows."""

from __future__ import annotations

from followtrack.llm.decontamination import document_leaks, leaks

QUESTION = "Yesterday morning Tom Hill bought 3 apples for 12 dollars and gave Mary 3 of them, so how many did Tom Hill keep?"


def test_reparameterised_question(spark):
    # Made-up questions and documents.
    items = spark.createDataFrame([(1, QUESTION), (2, "What is the capital city of the largest country in southern Europe?"),
                                   (3, None), (4, ""), (5, "Too short")], "item_id long, text string")
    other = QUESTION.replace("Tom Hill", "Ann").replace("3", "41").replace("12 dollars", "7.50 euros")
    mixed = QUESTION.replace("gave Mary 3", "gave Mary 9").replace("did Tom Hill", "did Bob")
    docs = spark.createDataFrame([
        (1, "Some words first, in 1999. " + QUESTION + " More words."),
        (2, "A page that Bob wrote on 3 May. " + other + " And more."),
        (3, mixed), (4, "what is - the capital city of the largest country in southern Europe"),
        (5, "What is the capital city of France and why is the largest country cold?"),
        (6, None), (7, ""), (None, QUESTION), (8, "too short"), (9, "word " * 50_000 + QUESTION), (9, QUESTION),
    ], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim_slots for r in leaks(docs, items).collect()}
    assert got.pop((9, 1)) is True
    assert got == {(1, 1): True, (2, 1): False, (4, 2): True, (8, 5): True}
    assert leaks(docs.limit(0), items).count() == 0 and leaks(docs, items.limit(0)).count() == 0


def test_slots_keep_their_places(spark):
    # Made-up question; its first word counts as a name only inside a sentence.
    question = "Anna has 5 red pears and 7 green ones, so Bert takes 5 of them home before he eats 7 more in the yard at noon"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "once more we ask, " + question), (2, question.split(" ", 3)[3]),
        (3, question.replace("home", "home in May")), (4, "In 1999, " + question.replace("takes 5", "takes 6")),
    ], "doc_id long, text string")
    assert {r.doc_id: r.verbatim_slots for r in leaks(docs, items).collect()} == {1: True, 2: True, 3: True}


def test_every_copy_in_a_document_counts(spark):
    # Made-up exercises: the first ones have values that don't fit the question.
    long = "On the long way home from the market near the old stone bridge, y" + QUESTION[1:]
    items = spark.createDataFrame([(1, QUESTION), (2, long)], "item_id long, text string")
    other = QUESTION.replace("gave Mary 3", "gave Mary 9")
    docs = spark.createDataFrame([
        (1, f"{other} {other} {QUESTION} {other}"), (2, f"{other} {other}"),
        (3, f"{long.replace('gave Mary 3', 'gave Mary 9')} {long.replace('so how', 'so tell me how')}"),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id): r.verbatim_slots for r in leaks(docs, items).collect()} == {(1, 1): True, (3, 2): True}


def test_names_in_any_case(spark):
    # Made-up question with a name in its middle.
    question = "what did the old captain tell his crew when Ahab came on deck before the storm and asked them to look for whales"
    items = spark.createDataFrame([(1, question), (2, QUESTION)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"so {question.lower()} again"), (2, question.upper()), (3, f"some words, {QUESTION.lower()}"),
        (4, "what did the old captain tell his crew"),
    ], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim_slots for r in leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (3, 2): True}


def test_runs_of_any_length(spark):
    # Made-up texts: long runs of capitalised words, of joined numbers and of separate ones.
    items = spark.createDataFrame([(1, QUESTION), (2, "1 2 3 4 5 6 7 8")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "see Mary " + "Bob Hill " * 50_000 + QUESTION), (2, "so " + "12," * 100_000 + "5 " + QUESTION),
        (3, "so " + "12 " * 100_000 + "5 " + QUESTION), (4, "9 8 7 6 5 4 3 2 1"),
    ], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, items).collect()} == {(1, 1), (2, 1), (3, 1)}


def test_other_values_in_a_long_question(spark):
    # Made-up question of 36 words: one value that doesn't fit changes few of its windows.
    question = "On the long way home from the market near the old stone bridge, y" + QUESTION[1:]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, question.replace("gave Mary 3", "gave Mary 9")), (2, question.lower()),
        (3, question.lower().replace("did tom hill", "did old bob")),
    ], "doc_id long, text string")
    assert {r.doc_id for r in leaks(docs, items).collect()} == {2}


def test_documents_that_hold_an_item(spark, data_dir):
    root = str(data_dir / "sf0.01")
    items = spark.read.parquet(f"{root}/benchmark.parquet").collect()
    texts = spark.read.parquet(f"{root}/documents.parquet").where("text is not null").collect()
    want = {(d.doc_id, i.item_id) for d in texts for i in items if i.text in d.text}
    got = {(r.doc_id, r.item_id) for r in document_leaks(spark, root).collect()}
    assert want and want <= got
    assert len(got - want) <= 0.1 * len(want)
