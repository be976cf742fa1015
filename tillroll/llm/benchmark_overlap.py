"""Finding benchmark passages in training documents, by winnowing.

Both sides are cut into windows of ``width`` consecutive words. Of each window's
word runs of about half that length, the one with the lowest hash is kept as the
window's fingerprint. Neighbouring windows mostly keep the same one, so a third
of the positions or less stays. Equal windows keep the same run: a shared window
therefore always shows as a shared fingerprint, while most documents have none.

Where a fingerprint meets one of the benchmark, it is extended to the windows
around it, and those are looked up among the benchmark's. A window matches one
row at most, however many items hold it: windows carry a key for their set of
items. So a passage that many items and many documents share costs no pairs.

All steps are DataFrame functions. Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once though used often."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: str) -> Column:
    """Hashes of a text's words in lower case; only at its ends may one be of no word."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, _GAPS), lambda word: F.xxhash64(word))


def _fingerprints(words: Column, width: int) -> Column:
    """The lowest run of each window of ``width`` words: its hash in the upper half, its place below."""
    run = (width + 1) // 2

    def hashed(word: Column, at: Column) -> Column:
        following = [F.get(words, at + k) for k in range(1, run)]
        return F.shiftleft(F.hash(word, *following).cast("bigint"), 32).bitwiseOR(at.cast("bigint"))

    def lowest(runs: Column) -> Column:
        if width == run:
            return runs
        return F.array_distinct(F.transform(runs, lambda x, at: F.least(x, *(F.get(runs, at + k) for k in range(1, width - run + 1)))))

    return _bound(F.transform(words, hashed), lowest)


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item, width, words, window``: a row per window; short items are one window."""
    nothing = F.xxhash64(F.lit(""))
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), F.filter(_words("text"), lambda x: x != nothing).alias("words"))
    words = words.where("size(words) > 0").withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    return words.select("item", "width", F.explode(F.transform(starts, lambda at: F.slice("words", at, F.col("width")))).alias("window"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Marks documents ``doc_id, text`` that hold passages of ``item_id, text``.

    A-Z are lower-cased; words are runs of digits, letters and characters beyond
    ASCII. A passage is ``width`` consecutive words of an item, or a whole item
    of fewer. Texts without words, null ones too, neither hit nor are hit. Items
    without an id mark words, but don't count as items. Rows of equal doc_id
    each give a row of their own. Other columns are ignored.

    Returns ``doc_id, n_words, n_hit`` (words inside such passages) and
    ``items`` (the ids of all items with a passage in the document, as sorted strings).
    """
    windows = stored(_benchmark_windows(benchmark, width), "benchmark-windows")
    sets = windows.groupBy("width", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    sets = stored(sets.withColumn("set", F.sha2(F.array_join("items", "\n"), 256)), "benchmark-item-sets")
    known = broadcast_if_small(sets.select("width", "window", "set"))
    widths = sorted(row["width"] for row in sets.select("width").distinct().collect())  # at most ``width`` values
    marks = [
        windows.where(F.col("width") == n).select("width", F.shiftright(F.get(_fingerprints(F.col("window"), n), F.lit(0)), 32).alias("mark"))
        for n in widths
    ]
    docs = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    counted = docs.select("doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    found = [_matches(docs, n, mark.distinct(), known) for n, mark in zip(widths, marks, strict=True)]
    if not found:
        return counted.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    each = hits.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("set")).alias("sets")
    )
    each = stored(each.select("doc_id", "text_key", _covered("spans").alias("n_hit"), "sets"), "benchmark-hits")
    # Documents with the same passages share one list of items.
    of_set = sets.select("set", "items").dropDuplicates(["set"])
    lists = each.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(of_set, "set")
    lists = lists.select("sets", F.explode_outer("items").alias("item")).groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hit = each.join(lists, "sets").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return counted.join(hit, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _matches(docs: DataFrame, width: int, marks: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end, set`` of the documents' windows that the benchmark has."""
    before = width - (width + 1) // 2

    def with_context(words: Column) -> Column:
        def around(found: Column) -> Column:
            at = found.bitwiseAND(F.lit(2**32 - 1)).cast("int")
            context = F.array(*(F.get(words, at + k) for k in range(-before, width)))
            return F.struct(F.shiftright(found, 32).alias("mark"), at.alias("at"), context.alias("context"))

        return F.transform(_fingerprints(words, width), around)

    marked = docs.select("doc_id", "text_key", F.inline(_bound(_words("text"), with_context)))
    marked = marked.join(broadcast_if_small(stored(marks.select("mark"), "benchmark-marks"), 2_000_000), "mark", "left_semi")
    starts = F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(before + 1)), lambda k: F.slice("context", k, width)))
    extended = marked.select("doc_id", "text_key", "at", starts.alias("shift", "window"))
    start = F.col("at") - before + F.col("shift")
    extended = extended.select("doc_id", "text_key", start.alias("start"), (start + width).alias("end"), "window")
    return extended.join(known.where(F.col("width") == width).select("window", "set"), "window").drop("window")


def _covered(spans: str) -> Column:
    """How many places the sorted ``spans`` cover together."""
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(total: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], total["reach"]), F.lit(0))
        return F.struct((total["n"] + more).alias("n"), F.greatest(total["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, begin, add, lambda total: total["n"])
