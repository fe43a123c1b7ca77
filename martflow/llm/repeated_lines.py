"""Removes passages of 50 words or more that already stand in another document.

All windows of 50 words are compared, over all documents. A word goes if it lies in a
window that an earlier document has too, so a repeated passage goes from its first to its
last word, wherever it stands and whatever share of the document it is.

To compare few windows, each one has a mark: the run of 16 words that starts with the pair of
words with the lowest hash, among those runs that lie in the window. Neighbouring windows mostly
have the same mark, and equal windows always do. Only windows whose mark stands in several texts
are compared, by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import run_dir

PASSAGE_WORDS, RUN_WORDS = 50, 16
WINDOW_PLACES = PASSAGE_WORDS - RUN_WORDS + 1
# A place is the hash of a pair of words with its position in the low bits.
POSITIONS = (1 << 31) - 1
LOWEST_FIFTH = -(1 << 63) + (1 << 64) // 5
SEPARATORS = r"[\x09-\x0D ]+"
# Cuts at the same places as SEPARATORS, which stay at the ends of the words.
WORD_STARTS = r"(?<=[\x09-\x0D ])(?![\x09-\x0D ])"
# Near copies are those that near_duplicates links: by sets of five words, without case.
SHINGLE_WORDS, COPY_PERCENT = 5, 80
# A table about so many documents goes to the texts; with more, the texts are shuffled.
BROADCAST_DOCUMENTS = 300_000


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read again."""
    folder = run_dir(table.sparkSession, "repeated_lines")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_DOCUMENTS else table


def document() -> Column:
    """What tells documents apart: the id and the text; a null id is like any other."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def word_hashes(text: Column) -> Column:
    return F.transform(F.split(text, SEPARATORS, -1), lambda word: F.xxhash64(word))


def with_marks(docs: DataFrame) -> DataFrame:
    """One row per ``mark``, with the ``first`` and ``last`` of the windows that have it.

    The lowest place of a window is nearly always among the lowest fifth of all places, so
    only those are compared with their neighbours. Texts where they are too far apart take
    all places. Lower places beyond the nearest three may be missed, which only gives more marks.
    """
    at = lambda place: place.bitwiseAND(F.lit(POSITIONS))
    words = docs.withColumn("words", F.split("text", SEPARATORS, -1)).drop("text")
    places = words.withColumn("places", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1)).bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(i.cast("long"))))
    low = places.withColumn("low", F.filter("places", lambda place: place < LOWEST_FIFTH))
    # The last place that is reached from the start without a longer step than a window allows.
    reached = F.aggregate("low", F.lit(-1).cast("long"), lambda last, place: F.when(
        at(place) - last <= WINDOW_PLACES, at(place)).otherwise(F.lit(-1 << 40)))
    stop = F.size("words") - RUN_WORDS + 1
    chosen = low.withColumn("places", F.when(stop - reached <= WINDOW_PLACES, F.col("low")).otherwise(
        F.col("places"))).drop("low")
    # An inner explode would be preceded by a filter on the array, which works it out once more.
    rows = chosen.select("*", F.posexplode_outer("places").alias("i", "place"))
    lower = lambda step: F.when(F.get("places", F.col("i") + step) < F.col("place"),
                                at(F.get("places", F.col("i") + step)))
    before = F.greatest(F.lit(-1), *(lower(-step) for step in (1, 2, 3)))
    after = F.least(stop, *(lower(step) for step in (1, 2, 3)))
    spans = rows.withColumns({
        "at": at(F.col("place")).cast("int"),
        "first": F.greatest(before + 1, at(F.col("place")) - WINDOW_PLACES + 1),
        "last": F.least(at(F.col("place")), after - WINDOW_PLACES)}).where("first <= last")
    return spans.withColumn("mark", F.xxhash64(F.slice("words", F.col("at") + 1, RUN_WORDS))).drop(
        "words", "places", "i", "place", "at")


def texts_with_shared_marks(docs: DataFrame) -> DataFrame:
    """One ``document`` per text that shares marks with another text, numbered in their order.

    ``spans`` holds the windows with these marks: the first one times 64, plus how many follow.
    """
    marks = stored(with_marks(docs.select(document(), "text")).select(
        "document", "mark", (F.col("first") * 64 + F.col("last") - F.col("first")).alias("span")))
    text_hash = F.col("document.text_hash")
    shared = marks.groupBy("mark").agg(F.min(text_hash).alias("one"), F.max(text_hash).alias(
        "other")).where("one != other").select("mark")
    texts = marks.join(shared, "mark", "left_semi").groupBy(text_hash.alias("text_hash")).agg(
        F.min("document.doc_id").alias("doc_id"), F.collect_set("span").alias("spans"))
    return stored(texts.select(F.struct("doc_id", "text_hash").alias("document"), "spans").orderBy(
        "document").withColumn("number", F.monotonically_increasing_id()))


def shared_windows(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``number`` of the text, first word ``at`` and hash of each window with a shared mark."""
    first = lambda span: F.shiftright(span, 6).cast("int")
    asked = docs.select(document(), "text").join(sent_if_small(texts), "document").select(
        "number", F.split("text", SEPARATORS, -1).alias("words"), F.flatten(F.transform("spans", lambda span: F.sequence(
            first(span), first(span) + span.bitwiseAND(F.lit(63)).cast("int")))).alias("starts"))
    windows = asked.select("number", "words", F.explode_outer("starts").alias("at"))
    return stored(windows.select("number", "at", F.xxhash64(
        F.slice("words", F.col("at") + 1, PASSAGE_WORDS)).alias("window")))


def near_copies(docs: DataFrame, texts: DataFrame, again: DataFrame) -> DataFrame:
    """``number`` of the texts that are near copies of an earlier one in which nothing repeats."""
    pairs = again.select("number", "first").distinct()
    pairs = stored(pairs.join(again.select(F.col("number").alias("first")).distinct(), "first", "left_anti"))
    asked = pairs.select("number").union(pairs.select("first")).distinct()
    asked = texts.where("document.doc_id is not null").select("document", "number").join(asked, "number")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    only_words = F.regexp_replace(lower, r"^[\x09-\x0D ]+|[\x09-\x0D ]+$", "")
    sets = docs.select(document(), "text").join(sent_if_small(stored(asked)), "document").select(
        "number", "document.doc_id", word_hashes(only_words).alias("words"))
    sets = stored(sets.select("number", "doc_id", F.array_distinct(F.transform(
        F.slice("words", 1, F.size("words") - SHINGLE_WORDS + 1), lambda word, i: F.xxhash64(
            word, *(F.get("words", i + step) for step in range(1, SHINGLE_WORDS))))).alias("shingles")))
    sizes = sets.select("number", "doc_id", F.size("shingles").alias("size")).distinct()
    first = lambda table: table.select(*(F.col(c).alias(f"first_{c}") for c in table.columns))
    alike = pairs.join(sizes, "number").join(
        first(sizes), F.col("first") == F.col("first_number")).where("first_doc_id < doc_id").where(
        100 * F.least("size", "first_size") >= COPY_PERCENT * F.greatest("size", "first_size"))
    both = F.size(F.array_intersect("shingles", "first_shingles"))
    return stored(alike.select("number", "first").join(sets.select("number", "shingles"), "number").join(
        first(sets.select("number", "shingles")), F.col("first") == F.col("first_number")).where(
        100 * both >= COPY_PERCENT * (F.size("shingles") + F.size("first_shingles") - both)).select(
        "number").distinct())


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per text that has any, the ``repeated`` runs of words: their first and last word."""
    texts = texts_with_shared_marks(docs)
    windows = shared_windows(docs, texts)
    firsts = windows.groupBy("window").agg(F.min("number").alias("first"), F.max("number").alias(
        "other")).where("first != other").select("window", "first")
    again = stored(windows.join(firsts, "window").where("number != first"))
    copies = near_copies(docs, texts, again)
    rest = again.join(copies, "number", "left_anti")
    # A copy goes as a whole later, so what only it had before stays in the next document.
    of_copies = rest.join(copies.withColumnRenamed("number", "first"), "first", "left_semi")
    next_firsts = of_copies.groupBy("window").agg(F.min("number").alias("next"))
    removed = rest.join(next_firsts, "window", "left").where("next is null or number != next")
    starts = removed.groupBy("number").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    apart = lambda i, step: F.coalesce(
        F.abs(F.get("starts", i + step) - F.get("starts", i)) > PASSAGE_WORDS, F.lit(True))
    runs = F.arrays_zip(
        F.filter("starts", lambda _, i: apart(i, -1)).alias("first"),
        F.transform(F.filter("starts", lambda _, i: apart(i, 1)),
                    lambda at: at + PASSAGE_WORDS - 1).alias("last"))
    return stored(starts.join(texts, "number").select("document.text_hash", F.transform(
        runs, lambda run: F.struct(run["first"].alias("first"), run["last"].alias("last"))).alias("repeated")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document as the struct ``doc``, with its ``kept_text`` and the ``removed`` runs of words.

    The first document by id keeps a passage. Equal texts are treated alike and stay equal.
    A near copy of an earlier document in which nothing repeats stays whole: ``near_duplicates``
    links the two, and its passages do not count as found before. What repeats only within
    one text stays too. A null text stays null. ``removed`` holds the first and last word of
    each removed run, counted from 0, and is empty if the text is unchanged.
    """
    again = repeated_runs(docs.select("doc_id", "text"))
    joined = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")).join(
        sent_if_small(again), "text_hash", "left")
    in_run = lambda i: F.exists("repeated", lambda at: i.between(at["first"], at["last"]))
    rest = F.array_join(F.filter(F.split("doc.text", WORD_STARTS, -1), lambda _, i: ~in_run(i)), "")
    return joined.select(
        "doc", F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(rest).alias("kept_text"),
        F.coalesce("repeated", F.array().cast("array<struct<first: int, last: int>>")).alias("removed"))
