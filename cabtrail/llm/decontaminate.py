"""Find benchmark passages in documents by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds the window's rarest word, so that word alone is looked
up; the position it must have in the document bounds where the window can
start, and the words there are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Windows sent to every task at a time: some 200 bytes each.
WINDOWS_AT_ONCE = 100_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    # lower() is faster, but changes letters outside ASCII too.
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    # Splitting at the other signs takes half the time of extracting each word.
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows (``window``, an array of words) with the ids of all items that have them."""
    cut = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        cut.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), window).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``windows`` occur in ``texts``: the row's keys, ``start``, ``size`` and ``items``."""
    # For posexplode() the optimizer adds a filter on the size of ``words``, which cuts every text once more.
    found = texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("position", "word"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = found.select("word").join(F.broadcast(vocabulary), "word").groupBy("word").count()
    each = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    # A word that no document has keeps its windows from occurring; it counts as the rarest.
    rarest = (
        each.join(F.broadcast(counts), "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("key"), F.first("items").alias("items"))
        .where("key.count > 0")
        .select(F.col("key.word").alias("word"), F.col("key.offset").alias("offset"), "window", "items")
    )
    start, size = F.col("position") - F.col("offset"), F.size("window")
    return (
        found.join(F.broadcast(rarest), "word")
        .where((start >= 0) & (start + size <= F.size("words")))
        .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
        .select("doc_id", "text_hash", start.alias("start"), size.alias("size"), "items")
    )


def covered(spans: Column) -> Column:
    """Words inside any of the sorted spans (``start``, ``size``)."""
    end = lambda s: s["start"] + s["size"]
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), end(s) - F.greatest(s["start"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], end(s)).alias("end"),
        ),
        lambda seen: seen["n"],
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside any window of an item) and ``items`` (ids, distinct) of each row.

    An item shorter than ``window`` words is one window; an item without words
    has none.  Items that share an id count as one, and an item without an id marks
    words but isn't listed.  Null texts have no words.  Repeated rows give a row
    each; other columns are not read.  All windows are looked up, a bounded
    number at a time.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    windows = item_windows(items, window, item_id_col, item_text_col).checkpoint()
    blocks = max(1, math.ceil(windows.count() / WINDOWS_AT_ONCE))
    hits = None
    for block in range(blocks):
        own = windows if blocks == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        part = occurrences(texts, own)
        hits = part if hits is None else hits.union(part)
    by_row = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        covered(F.array_sort(F.collect_set(F.struct("start", "size")))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    rows = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    none = F.array().cast(by_row.schema["items"].dataType)
    return rows.join(by_row, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
    )
