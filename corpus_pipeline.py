"""From raw documents to a training mixture, in five stages.

Each stage takes the session, the documents that the stage before it left and the folder of the
tables, and returns the documents that go on. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import decontamination, language, line_dedup, mixing, near_dedup
from txnlens.llm.columns import ASCII_SPACE, row_key
from txnlens.llm.folds import held_out
from txnlens.llm.storage import stored
from txnlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter."""
    model = language.fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return language.with_letters(docs)
    found = language.identify_language(docs, model, keep=docs.columns)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only where they first occur, by id. ``n_chars`` follows the text.

    So the first of many copies keeps its text. Documents of which nothing but white space is left go: all their lines stand elsewhere.
    """
    left = line_dedup.drop_repeated_lines(docs, keep_first=True).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(ASCII_SPACE)) != ""))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, and of rows equal in id and text keep one.

    Different texts under one id are judged each on its own. Rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("row", row_key())
    groups = near_dedup.near_duplicate_groups(named.select(F.col("row").alias("doc_id"), "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row")).distinct()
    kept = named.join(copies, "row", "left_anti").dropDuplicates(["row"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    rows = found.where(decontamination.is_contaminated()).select("row").distinct()
    return docs.withColumn("row", row_key()).join(rows, "row", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mixture, with ``epochs``, how often training reads each, and ``part``, the first tokens that it reads once more."""
    mixture = mixing.mix_sources(docs.withColumn("domain", mixing.text_form(F.col("text")))).where("epochs > 0 OR part > 0")
    chosen = mixture.groupBy("row").agg(F.max("epochs").alias("epochs"), F.max("part").alias("part"))
    return docs.withColumn("row", row_key()).join(chosen, "row").select(*docs.columns, "epochs", "part")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
