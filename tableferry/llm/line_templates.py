"""Removal of boilerplate lines with a log-template tree.

A line's branch in the tree is its number of tokens and its leading tokens, numbers masked.  A branch has
several templates: every line with those tokens masked that are rare at their place, and one of the tokens
that most of the branch's lines agree on.  Lines that fit a template found in enough unrelated documents are
boilerplate.

Copies share their lines too, but are no sign of boilerplate.  Equal texts therefore count as one document,
and so do, together, all texts with hardly a line of their own, such as slightly edited copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import broadcast_if_small
from tableferry.llm.decontaminate import document_key
from tableferry.workspace import materialize, read_table

#: Leading tokens on a branch; tokens at a line's start and end by which lines of different texts are compared.
DEPTH, RUN = 4, 8
#: A template recurs in over ``FEW`` + ``BY_CHANCE`` / tokens² unrelated documents, as shorter lines repeat more by chance.
FEW, BY_CHANCE = 2, 64
#: Share of a text in lines unlike those of any other text, from which on it counts as a document of its own.
OWN_TEXT = 0.3
#: Agreement that makes a place constant; constant places of a template; constant places that a line must match.
AGREEMENT, CONSTANT, MATCH = 0.5, 0.6, 0.8
VARIABLE = "<*>"


def _enough(count: str) -> Column:
    """Whether ``count`` unrelated documents are enough for lines of ``size`` tokens."""
    return F.col(count) > FEW + F.lit(BY_CHANCE) / (F.col("size") * F.col("size"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: ``doc``, ``place``, the masked ``line``, its ``size`` in tokens and its ``branch``."""
    masked = F.regexp_replace(F.lower("text"), "[0-9]+", VARIABLE)
    lines = docs.select(document_key().alias("doc"), F.split(masked, "\n").alias("lines"))
    # The outer form keeps Spark from working out the array again in a filter below.
    lines = lines.select("doc", F.posexplode_outer("lines").alias("place", "line")).withColumn("line", F.trim("line"))
    size = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.where("line <> ''").withColumn("size", size)
    return lines.withColumn("branch", F.xxhash64("size", F.substring_index("line", " ", DEPTH)))


def _own_texts(runs: DataFrame) -> DataFrame:
    """Hashes of the texts that count as documents of their own, as ``text_hash`` and again as ``source``."""
    sizes = runs.groupBy("text_hash", "run").agg(F.max("size").alias("size"))
    first, last = F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last")
    alone = sizes.groupBy("run").agg(first, last, F.max("size").alias("own")).where("text_hash = last")
    both = sizes.select("text_hash", "size", F.lit(0).alias("own")).union(alone.select("text_hash", F.lit(0), "own"))
    shares = both.groupBy("text_hash").agg(F.sum("own").alias("own"), F.sum("size").alias("size"))
    return shares.where(F.col("own") >= OWN_TEXT * F.col("size")).select("text_hash", F.col("text_hash").alias("source"))


def _by_source(uses: DataFrame, own: DataFrame) -> DataFrame:
    """Distinct ``uses`` with ``source`` for ``text_hash``: null for all texts that are not documents of their own."""
    return uses.distinct().join(own, "text_hash", "left").drop("text_hash").distinct()


def _templates(lines: DataFrame, uses: DataFrame) -> DataFrame:
    """The templates that each different line fits: ``branch``, ``size``, ``kind`` (a hash of the line) and ``template`` (a hash)."""
    spark = lines.sparkSession
    kinds = lines.select("branch", "kind", "line").distinct().join(uses.groupBy("branch", "kind").agg(F.count("*").alias("n")), ["branch", "kind"])
    kinds = materialize(kinds.select("branch", "kind", "n", F.split("line", " ").alias("tokens")), spark, "line-kinds")
    tokens = kinds.select("branch", F.size("tokens").alias("size"), "kind", "n", F.posexplode("tokens").alias("at", "token"))
    counts = materialize(tokens.groupBy("branch", "size", "at", "token").agg(F.sum("n").alias("n")), spark, "line-tokens")
    constant = F.size(F.filter("template", lambda t: t != VARIABLE))
    enough = constant >= CONSTANT * F.size("template")

    common = counts.where(_enough("n")).select("branch", "at", "token", F.col("token").alias("common"))
    masked = (
        tokens.drop("n").join(broadcast_if_small(common), ["branch", "at", "token"], "left")
        .groupBy("branch", "kind").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("common", F.lit(VARIABLE)).alias("token")))).alias("template"))
        .select("branch", "kind", F.col("template.token").alias("template")).where(enough)
    )
    agreed = (
        counts.groupBy("branch", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("n"))
        .select("branch", "at", F.when(F.col("top.n") >= AGREEMENT * F.col("n"), F.col("top.token")).otherwise(VARIABLE).alias("token"))
        .groupBy("branch").agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("template"))
        .select("branch", F.col("template.token").alias("template")).where(enough)
    )
    # Stored first, so that the lines of a very common branch need not meet in the task that made its template.
    agreed = broadcast_if_small(materialize(agreed, spark, "agreed-templates"))
    same = F.zip_with("template", "tokens", lambda t, x: (t != VARIABLE) & (t == x))
    near = kinds.join(agreed, "branch").where(F.size(F.filter(same, lambda x: x)) >= MATCH * constant)
    size = F.size("template").alias("size")
    return masked.select("branch", size, "kind", F.xxhash64("template").alias("template")).union(
        near.select("branch", size, "kind", F.xxhash64(F.lit("agreed"), "template").alias("template"))
    )


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """The places of boilerplate lines: ``doc`` (see ``document_key``) and ``places``, counted from 0."""
    spark = docs.sparkSession
    # One of the two runs, picked by hash: later words count too, and most edits leave it as it is.
    run = F.least(*[F.xxhash64(F.substring_index("line", " ", n)) for n in (RUN, -RUN)]).alias("run")
    runs = materialize(_lines(docs).select("doc.text_hash", "branch", "size", run), spark, "line-runs")
    own = broadcast_if_small(materialize(_own_texts(runs), spark, "own-texts"))
    recurring = _by_source(runs.select("text_hash", "branch", "size"), own).groupBy("branch", "size").agg(F.count("*").alias("documents"))
    recurring = materialize(recurring.where(_enough("documents")).select("branch"), spark, "recurring-branches")
    lines = _lines(docs).join(broadcast_if_small(recurring), "branch").withColumn("text_hash", F.col("doc.text_hash"))
    lines = lines.select("doc", "text_hash", "place", "branch", F.xxhash64("line").alias("kind"), "line")
    lines = materialize(lines, spark, "recurring-lines")
    uses = materialize(_by_source(lines.select("text_hash", "branch", "kind"), own), spark, "line-uses")
    fits = broadcast_if_small(materialize(_templates(lines, uses), spark, "line-templates"))
    found = uses.join(fits, ["branch", "kind"]).select("branch", "size", "template", "source").distinct()
    found = found.groupBy("branch", "size", "template").agg(F.count("*").alias("documents")).where(_enough("documents"))
    found = broadcast_if_small(materialize(found.select("branch", "template"), spark, "recurring-templates"))
    kinds = materialize(fits.join(found, ["branch", "template"]).select("branch", "kind").distinct(), spark, "boilerplate-kinds")
    return lines.join(broadcast_if_small(kinds), ["branch", "kind"]).groupBy("doc").agg(F.collect_set("place").alias("places"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and their number in ``n_dropped``.

    All rows stay: a text of boilerplate alone becomes empty, and a null text stays null.  Blank lines
    and lines of numbers alone are never boilerplate.  ``doc_id`` may repeat or be null.
    """
    docs = docs.drop("n_dropped")
    found = materialize(boilerplate_lines(docs), docs.sparkSession, "boilerplate-lines")
    found = found.select(F.col("doc").alias("_doc"), F.col("places").alias("_places"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_places", i))
    return (
        docs.join(broadcast_if_small(found), document_key() == F.col("_doc"), "left")
        .withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped", F.coalesce(F.when(F.col("_places").isNotNull(), F.size("_places")), F.lit(0)).cast("long"))
        .drop("_doc", "_places")
    )


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_boilerplate(docs).select("doc_id", "n_dropped", "text")
