"""Benchmark decontamination: finds the words of documents that a benchmark holds too.

Benchmark texts become windows of ``WINDOW`` normalised words. The windows are
few, so each row is checked against their hash set where it lies, with column
expressions only; a benchmark of more than ``MAX_SET`` windows is joined instead.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import merged

WINDOW = 10
MAX_SET = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct windows of a benchmark: ``window`` (words joined by spaces), ``n`` and ``items``.

    An item of fewer words is one shorter window; one without words has none.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
    return (benchmark.select(benchmark[item_id].cast("string").alias("item"),
                             normalised_words(benchmark[text]).alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice(words, i, window))).alias("w"))
            .groupBy(F.array_join("w", " ").alias("window"), F.size("w").alias("n"))
            .agg(F.collect_set("item").alias("items")))


def _places(words: Column, sizes: list[int], windows: list | None) -> Column:
    """Place (from 0), size and words of the windows of a text; only known ones if ``windows`` is given."""
    found = [_places_of(words, n, None if windows is None else [w["window"] for w in windows if w["n"] == n])
             for n in sizes]
    return F.concat(*found) if found else F.array().cast("array<struct<start:int,n:int,window:string>>")


def _places_of(words: Column, n: int, windows: list[str] | None) -> Column:
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
        F.array().cast("array<int>"))

    def window(i: Column) -> Column:
        return F.array_join(F.slice(words, i + 1, n), " ")

    if windows is not None:
        # A window can only stand where its longest word does, and long words are rare.
        anchors = {max(w.split(" "), key=len) for w in windows}
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(*anchors))
        near = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
            F.greatest(i - n + 1, F.lit(0)), F.greatest(F.least(i, F.size(words) - n), F.lit(0))))))
        starts = F.when(F.size(words) >= n, F.filter(near, lambda i: window(i).isin(*windows))).otherwise(
            F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"), window(i).alias("window")))


def _known(windows: DataFrame, max_set: int) -> tuple[list[int], list | None]:
    """Window sizes that occur, and the windows themselves unless there are more than ``max_set``."""
    some = windows.select("window", "n").limit(max_set + 1).collect()
    if len(some) <= max_set:
        return sorted({w["n"] for w in some}), some
    return sorted(r["n"] for r in windows.select("n").distinct().collect()), None


def find_benchmark(documents: DataFrame, windows: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   max_set: int = MAX_SET) -> DataFrame:
    """How much benchmark text every row holds, and of which items.

    Columns: ``doc_id``, ``n_words``, ``hits`` (start and end word of each maximal
    run inside found windows) and ``items`` (their ids as strings, sorted). A null
    text has no words; repeated rows are judged each; null ids stay null.
    """
    sizes, known = _known(windows, max_set)
    # One more entry per row, at place -1, carries its number of words.
    places = (documents.select(F.monotonically_increasing_id().alias("row"), documents[doc_id].alias("id"),
                               documents[text].alias("text"))
        .select("row", "id", F.explode(_let(normalised_words(F.col("text")), lambda words: F.concat(
            _places(words, sizes, known),
            F.array(F.struct(F.lit(-1).alias("start"), F.size(words).alias("n"),
                             F.lit(None).cast("string").alias("window")))))).alias("place"))
        .select("row", "id", "place.*"))
    windows = windows.select("window", "items")
    joined = places.join(windows if known is None else F.broadcast(windows), "window", "left")
    return (joined.groupBy("row", "id")
            .agg(F.max(F.when(F.col("start") < 0, F.col("n"))).cast("long").alias("n_words"),
                 F.collect_list(F.when(F.col("items").isNotNull(), F.struct(
                    "start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("id").alias(doc_id), "n_words", merged("spans").alias("hits"), "items"))


def drop_contaminated(documents: DataFrame, windows: DataFrame, text: str = "text", max_set: int = MAX_SET) -> DataFrame:
    """The rows of ``documents``, columns unchanged, that hold no benchmark window.

    Every row is judged by its own text, whatever its id: rows that repeat an id or
    have none are kept or dropped each. Null and empty texts are kept.
    """
    sizes, known = _known(windows, max_set)
    if known is not None:
        return documents.where(_let(normalised_words(documents[text]),
                                    lambda words: F.size(_places(words, sizes, known)) == 0))
    # Equal texts are equally contaminated, so the text itself is the key.
    coded = documents.select(F.xxhash64(documents[text]).alias("code"), documents[text].alias("text"))
    hit = find_benchmark(coded, windows, "code", "text", max_set).where(F.size("hits") > 0).select("code").distinct()
    return documents.join(hit, F.xxhash64(documents[text]) == hit["code"], "left_anti")
