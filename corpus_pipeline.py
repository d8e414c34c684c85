"""From raw documents to a training mix: the stages that a corpus passes through, in order.

Each stage takes the Spark session, the documents that the stage before kept, and the folder of tables.
All but the last return the columns of their input. :func:`run` stores the result of each stage in the
shared checkpoint folder and goes on from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.key_filter import key_filter, with_may_match
from wayfarer.llm.decontamination import benchmark_items
from wayfarer.llm.mixing import training_order
from wayfarer.llm.near_duplicates import near_duplicates
from wayfarer.llm.personal_data import mask_personal_data
from wayfarer.llm.tables import stored
from wayfarer.llm.toxicity import TOXIC_FROM, expected_severity, train_toxicity
from wayfarer.llm.words import read_corpus_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected toxicity grade, learned from the folder's labels, stays below the limit."""
    model = train_toxicity(docs, read_corpus_table(spark, folder, "labels"))
    # Stored here, as that hands texts to the model in small batches, however the caller reads the result.
    return stored(docs.where(expected_severity(spark, F.col("text"), model) < TOXIC_FROM), "not-toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and all documents in no group.

    Rows are told apart even if they have the same id or none; a row with an id stays rather than one without.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates(rows.select("row", "doc.text"), "row").select("row", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("none"), F.col("doc.doc_id").alias("doc_id"), "row")
    members = stored(groups.join(rows.select("row", order.alias("order")), "row"), "members")
    stays = members.groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    dropped = stored(members.join(stays, "row", "left_anti").select("row"), "dropped")
    # Only rows that may be dropped are shuffled to find out.
    flagged = with_may_match(rows, [F.col("row")], key_filter(dropped), "doubtful")
    return flagged.where("NOT doubtful").select("doc.*").union(flagged.where("doubtful").join(dropped, "row", "left_anti").select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    return docs.where(F.size(benchmark_items(spark, F.col("text"), read_corpus_table(spark, folder, "benchmark"))) == 0)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents in training order, once for each time they are used."""
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's ``documents`` after all stages."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
