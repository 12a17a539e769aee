"""Finding benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document can
only contain a window if it contains the window's rarest word, so documents
are joined on that word alone, with the word after it as a positional bound.
Few places pass; there every window is compared word by word. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.rows import ascii_lower, attach, keyed
from supplyscope.session import materialize

WINDOW_WORDS = 10
#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark tables up to this many rows are copied to all tasks, larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def _pieces(text: str) -> Column:
    """Words in their own case; the first and last piece may be empty."""
    return F.split(text, SEPARATORS, -1)


def _copied(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def _windows(items: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """Anchors to look for: word, next_word, item_id, and the windows around that place of the item.

    A window's anchor is its rarest word but the last one, by count in the
    documents, then by the word itself and its place.
    """
    words = items.select("item_id", "item_words", F.posexplode("item_words").alias("place", "word"))
    words = words.join(counts, "word", "left").fillna(0, "n")
    reach = F.least(F.lit(size), F.size("item_words"))
    first = F.greatest(F.lit(0), F.col("place") - reach + F.when(reach > 1, 2).otherwise(1))
    last = F.least(F.col("place"), F.size("item_words") - reach)
    spots = words.where(first <= last).select(
        "item_id", "item_words", "place", "word", "n", reach.alias("reach"), F.explode(F.sequence(first, last)).alias("start")
    )
    rarest = spots.groupBy("item_id", "item_words", "reach", "start").agg(F.min(F.struct("n", "word", "place")).alias("anchor"))
    rarest = rarest.where("anchor.n > 0")
    window = F.struct(
        (F.col("start") - F.col("anchor.place")).alias("shift"),
        F.slice("item_words", F.col("start") + 1, F.col("reach")).alias("words"),
    )
    follower = F.when(F.col("reach") > 1, F.get("item_words", F.col("anchor.place") + 1))
    return (
        rarest.select("item_id", "anchor.word", "anchor.place", follower.alias("next_word"), window.alias("window"))
        .groupBy("item_id", "word", "place", "next_word")
        .agg(F.collect_set("window").alias("windows"))
        .drop("place")
    )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, carry: bool = False
) -> DataFrame:
    """One row per document: doc_id, text, n_words, n_hit, item_ids, hit_words and contaminated.

    Words are lower-cased in A-Z and split at ASCII characters other than
    letters and digits. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter; a word is hit if it lies in any
    occurrence of a window. ``hit_words`` has the places of these words and
    ``item_ids`` the sorted ids, as text, of items that occur. Null and empty
    texts hold no words, items without words never occur, items with a null id
    hit words but are not listed. Other columns are ignored, or kept in the
    struct ``row`` with ``carry``.
    """
    pieces = F.transform(_pieces("item_text"), ascii_lower)
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("item_text"))
        .select("item_id", F.filter(pieces, lambda w: w != "").alias("item_words"))
        .where(F.size("item_words") > 0)
        .distinct()
    )
    rows = keyed(docs, carry)
    spoken = items.select(F.explode("item_words").alias("word")).distinct()
    counts = (
        rows.select(F.explode(_pieces("text")).alias("piece"))
        .select(ascii_lower(F.col("piece")).alias("word"))
        .join(_copied(spoken, spoken.count()), "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    anchors = materialize(_windows(items, counts, window_words), "benchmark_anchors")

    text_pieces = _pieces("text")
    pairs = F.arrays_zip(text_pieces.alias("piece"), F.slice(text_pieces, 2, F.size(text_pieces)).alias("follower"))
    places = rows.select("doc_id", "text_hash", F.posexplode(pairs).alias("at", "pair")).select(
        "doc_id", "text_hash", "at", ascii_lower(F.col("pair.piece")).alias("word"), F.col("pair.follower").alias("follower")
    )
    fits = F.col("next_word").isNull() | (F.col("next_word") == ascii_lower(F.col("follower")))
    candidates = (
        places.join(_copied(anchors, anchors.count()), "word")
        .where(fits)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("at", "item_id", "windows")).alias("candidates"))
    )
    joined = attach(rows, candidates).withColumn("pieces", _pieces("text"))

    def occurrences(c: Column) -> Column:
        def occurs(w: Column) -> Column:
            start = c["at"] + w["shift"]
            return (start >= 0) & (F.transform(F.slice("pieces", F.greatest(start, F.lit(0)) + 1, F.size(w["words"])), ascii_lower) == w["words"])

        return F.transform(
            F.filter(c["windows"], occurs),
            lambda w: F.struct(c["item_id"].alias("item_id"), (c["at"] + w["shift"]).alias("start"), F.size(w["words"]).alias("length")),
        )

    found = joined.withColumn("found", F.flatten(F.transform(F.coalesce("candidates", F.array()), occurrences)))
    spans = F.transform("found", lambda f: F.sequence(f["start"], f["start"] + f["length"] - 1))
    blank = (F.get("pieces", F.lit(0)) == "").cast("int")
    blank_end = ((F.size("pieces") > 1) & (F.element_at("pieces", -1) == "")).cast("int")
    return found.select(
        "doc_id",
        "text",
        *(["row"] if carry else []),
        (F.size("pieces") - blank - blank_end).cast("long").alias("n_words"),
        F.transform(F.array_sort(F.array_distinct(F.flatten(spans))), lambda p: p - blank).alias("hit_words"),
        F.array_sort(F.array_distinct(F.filter("found.item_id", lambda i: i.isNotNull()))).alias("item_ids"),
    ).select("*", F.size("hit_words").cast("long").alias("n_hit"), (F.size("hit_words") > 0).alias("contaminated"))
