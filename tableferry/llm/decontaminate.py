"""Benchmark decontamination by winnowing.

Of every six neighbouring 5-word grams the one with the smallest hash is a text's fingerprint, so two texts
that share ten words in a row share a fingerprint within them.  Fingerprints of documents and items are
joined, and each hit is extended to the ten-word windows around it and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import broadcast_if_small, fold_ascii
from tableferry.workspace import materialize, read_table

#: Words of a gram, and grams of a winnowing window; together they cover ``SPAN`` words.
GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1

#: ASCII characters that part words (after folding): all but digits and a-z.
SEPARATORS = "".join(map(chr, (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))))
_SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The low bits of a fingerprint hold its place in the text, the others its hash.
_PLACE_BITS = 30


def words(text: Column) -> Column:
    """The words of a text in lower case; a null text has none."""
    trimmed = F.btrim(fold_ascii(F.coalesce(text, F.lit(""))), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SEPARATOR_RUN))


def _placed(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, _PLACE_BITS), _PLACE_BITS) + place


def _places(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``prints``: winnowed grams, and every run of each length in ``short``, with their places.

    Explode the result with ``explode_outer``: the filter that Spark infers for ``explode`` would be moved
    below and work out every array again for each of its elements.
    """
    n = F.size("words")

    def runs(size: int, hashed: list[Column]) -> Column:
        """Every run of ``size`` words, hashed after ``hashed``, with its place."""
        run = lambda i: _placed(F.xxhash64(*hashed, *(F.get("words", i + j) for j in range(size))), i)
        return F.transform(_places(n - size + 1), run)

    least = lambda i: F.least(*(F.get("grams", i + j) for j in range(WINDOW)))
    winnowed = F.array_distinct(F.transform(_places(n - SPAN + 1), least))
    df = df.withColumn("grams", runs(GRAM, []))
    return df.withColumn("prints", F.concat(winnowed, *(runs(size, [F.lit(size)]) for size in short))).drop("grams")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that occur in each document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  An item occurs where ten
    of its words in a row do, or all of them if it has fewer.  Returns, for documents with an occurrence,
    ``doc``, the document's key (see ``document_key``), ``spans``, the distinct (start, length) word runs,
    and ``item_ids``, the sorted distinct ids as strings (a null id is an empty one).
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(SPAN))
    windows = materialize(
        items.withColumn("length", size).where("length > 0")
        .select("item_id", "length", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
        .select("item_id", "length", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"))
        .distinct(),
        spark,
        "benchmark-windows",
    )
    short = sorted(r["length"] for r in windows.where(F.col("length") < SPAN).select("length").distinct().collect())
    split = lambda df: df.withColumn("words", F.split("window", " "))
    known = materialize(
        _fingerprints(split(windows), short)
        .select("length", F.explode_outer("prints").alias("print"))
        .select("length", F.shiftright("print", _PLACE_BITS).alias("hash"))
        .distinct(),
        spark,
        "benchmark-fingerprints",
    )
    place = F.col("print").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
    keyed = docs.select(document_key().alias("doc"), "text")
    hits = (
        _fingerprints(keyed.select("doc", words(F.col("text")).alias("words")), short)
        .select("doc", F.explode_outer("prints").alias("print"))
        .select("doc", place.alias("place"), F.shiftright("print", _PLACE_BITS).alias("hash"))
        .join(broadcast_if_small(known), "hash")
    )
    hits = materialize(hits.select("doc", "place", "length").distinct(), spark, "fingerprint-hits")
    around = F.when(F.col("length") < SPAN, F.array("place")).otherwise(F.sequence(F.col("place") - WINDOW + 1, F.col("place")))
    starts = hits.select("doc", "length", F.explode(around).alias("start")).groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    found = (
        keyed.join(broadcast_if_small(materialize(starts, spark, "candidate-runs")), "doc")
        .dropDuplicates(["doc"])
        .select("doc", words(F.col("text")).alias("words"), "runs")
        .select("doc", "words", F.explode("runs").alias("run"))
        .where("run.start >= 0 and run.start + run.length <= size(words)")
        .select("doc", "run", F.array_join(F.slice("words", F.col("run.start") + 1, F.col("run.length")), " ").alias("window"))
        .join(broadcast_if_small(windows.select("item_id", "window")), "window")
    )
    return found.groupBy("doc").agg(
        F.collect_set("run").alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def document_key() -> Column:
    """Tells documents apart even where ids repeat or are null: the id and a hash of the text."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those in which a benchmark item occurs."""
    leaks = materialize(find_leaks(docs, items).select(F.col("doc").alias("leak")), docs.sparkSession, "leaks")
    return docs.join(broadcast_if_small(leaks), document_key() == F.col("leak"), "left_anti")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words lie in benchmark passages and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = materialize(find_leaks(docs, read_table(spark, tables_dir, "benchmark")), spark, "leaks")
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hit = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", document_key().alias("doc"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(broadcast_if_small(leaks), "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("spans").isNull(), 0).otherwise(hit).cast("long").alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )
