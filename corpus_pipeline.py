"""Corpus preparation from raw documents to tokens, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before it kept, and
returns a DataFrame.  ``run`` writes each stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import bpe, decontaminate, langid, line_templates, near_dup
from tableferry.workspace import materialize, read_table


#: The columns that stages read or change; further ones are carried along under names that no stage uses.
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def _carried(docs: DataFrame) -> dict[str, str]:
    return {name: name if name in DOCUMENT else f"carried_{i}" for i, name in enumerate(docs.columns)}


def _own(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed(_carried(docs))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select([F.col(now).alias(name) for name, now in _carried(docs).items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a determinable one go.

    Where no document has a label to learn from, all that hold letters stay as they are.
    """
    model = langid.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = langid.predict(_own(docs), model).where(F.col("lang_pred") != langid.UNDETERMINED)
    return _restored(found.withColumn("lang", F.col("lang_pred")), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; documents that hold nothing else go."""
    cleaned = line_templates.drop_boilerplate(_own(docs)).where("n_dropped = 0 or trim(text) <> ''")
    return _restored(cleaned.withColumn("n_chars", F.length("text").cast("long")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _restored(near_dup.drop_near_duplicates(_own(docs)), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which a passage of the benchmark occurs."""
    return _restored(decontaminate.drop_leaking(_own(docs), read_table(spark, tables_dir, "benchmark")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text and the text that they decode to.

    The ids are stored first, so that a task needs one Python worker at a time and not two.
    """
    path = bpe.tokenizer_path()
    return bpe.decode(materialize(bpe.encode(docs, path), spark, "token-ids"), path)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
