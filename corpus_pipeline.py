"""Documents to training mix: each stage is written as Parquet and feeds the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.decontamination import contamination
from engagekit.llm.languages import fit_languages, predict_languages
from engagekit.llm.line_templates import drop_template_lines
from engagekit.llm.mixing import mix
from engagekit.llm.queries import MIX_WEIGHTS, mix_levels, table
from engagekit.llm.simhash import near_duplicates
from engagekit.llm.stages import stored


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has labels for.

    Null and empty texts and those without a letter go; repeated rows stay.
    """
    found = predict_languages(docs, fit_languages(docs))
    return found.filter("not rejected").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without recurring lines; one that has no other lines goes.

    Null and empty texts stay as they are; repeated rows lose the same lines.
    """
    found = drop_template_lines(docs)
    return found.filter("n_dropped = 0 or trim(text) != ''") \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or for a row without one a hash of its text."""
    of_text = F.shiftrightunsigned(F.xxhash64("text"), 1)
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), of_text))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of rows that repeat its id and text, one stays.
    """
    keyed = with_key(docs)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = F.count_if(F.col("doc_id") == F.col("component_id"))
    # Those that go and those that repeat are few, so texts are joined with small tables.
    others = stored(groups.groupBy(F.col("doc_id").alias("_key")).agg(firsts.alias("firsts")).filter("firsts != 1"),
                    "group_others")
    once = keyed.join(others, "_key", "left_anti")
    repeated = others.filter("firsts > 1")
    if repeated.isEmpty():
        return once.select(docs.columns)
    return once.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key", "text"])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage.

    Null and empty texts stay; rows that repeat an id go if one of them holds a passage.
    """
    keyed = with_key(docs)
    found = contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    # Stored, so that the planner knows how few they are and needn't shuffle the texts.
    leaks = stored(found.filter("n_hit > 0").select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with how often each is used.  Texts without words are never used."""
    return mix(docs, mix_levels(), MIX_WEIGHTS)


STAGES = [
    ("language identification", in_known_languages),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
