"""Prepare a table of documents for training: filter, deduplicate, and pack into token sequences.

Each stage takes what the stage before it kept. All but the last return the
columns of the documents. The first stage gives every row a ``doc_id`` of its
own, see ``with_own_ids``; the others rely on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm import near_duplicates, packing, quality_classifier, quality_rules, repeats
from cadence.llm.storage import saved, shuffle_partitions
from cadence.sources.tables import read_table

#: A passage of some fifty words has about this many bytes. Shorter repeats are phrases and stay.
PASSAGE_BYTES = 250
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).join(chosen.select("doc_id"), "doc_id", "left_semi")


def with_own_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct rows of ``docs``, each with a doc_id that no other row has.

    Rows that agree in all columns count once. Of different rows with one
    doc_id, one keeps it; the others, and rows without a doc_id, get new ones
    above all that ``docs`` and ``labels`` use.
    """
    docs = docs.select(*COLUMNS)
    unclear = saved(docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("unclear")), "unclear-ids")
    if unclear.isEmpty():
        return docs
    matches = F.col("doc_id").eqNullSafe(F.col("unclear"))
    # Dealt and sorted by content, so that equal input gets equal ids.
    rows = docs.join(unclear, matches, "left_semi").repartition(shuffle_partitions(docs), *COLUMNS).dropDuplicates(COLUMNS)
    rows = saved(rows.sortWithinPartitions(*COLUMNS).withColumn("place", F.monotonically_increasing_id()), "unclear-rows")
    keepers = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("place").alias("place")).withColumnRenamed("doc_id", "own")
    highest = docs.select("doc_id").union(labels.select("doc_id")).agg(F.max("doc_id")).first()[0] or 0
    doc_id = F.coalesce("own", F.lit(highest) + 1 + F.col("place")).alias("doc_id")
    settled = rows.join(keepers, "place", "left").select(doc_id, *COLUMNS[1:])
    return docs.join(unclear, matches, "left_anti").unionByName(settled)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels")
    docs = with_own_ids(docs, labels)
    return _only(docs, quality_classifier.judge_table(docs, labels).where("kept"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return _only(docs, quality_rules.apply_rules(docs, read_table(spark, sf_dir, "labels")).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id."""
    return _only(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES, carried=("text", "lang", "source", "n_chars"), whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("carried.text")).otherwise(F.col("kept").cast("string"))
    rest = cut.select("doc_id", text.alias("text"), "carried.lang", "carried.source", "n_removed")
    rest = rest.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return rest.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and give every piece its place in a sequence of 4096 tokens."""
    return packing.pack_table(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
