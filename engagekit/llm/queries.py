"""Corpus jobs over a folder of tables: one row for each document or page.

Each function takes ``(spark, folder)``, applies one operator to the whole
table and derives short columns, such as hashes of long texts, from its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.decontamination import contamination
from engagekit.llm.languages import fit_languages, predict_languages
from engagekit.llm.lexical_search import search
from engagekit.llm.line_templates import drop_template_lines
from engagekit.llm.mixing import mix
from engagekit.llm.personal_data import KINDS, find_personal_data
from engagekit.llm.ratings import fit_ratings, predict_ratings
from engagekit.llm.simhash import near_duplicates
from engagekit.llm.substrings import remove_repeated_passages
from engagekit.llm.text_rules import judge_texts
from engagekit.llm.urls import Rule, judge_urls

URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]

# Shares of a mix: at the top prose against tables, then languages in each.
MIX_WEIGHTS = {("prose",): 9.0, ("tables",): 1.0, ("prose", "en"): 6.0, ("prose", "fr"): 1.5,
               ("prose", "de"): 1.5, ("prose", "es"): 1.0}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document.

    A text with cells between bars is of the domain ``tables``.
    """
    return {"domain": F.when(F.coalesce(F.instr("text", " | "), F.lit(0)) > 0, "tables").otherwise("prose"),
            "lang": F.col("lang"), "source": F.col("source")}


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it's likely to deserve the best.

    Grades come from the labels: 0 toxic, 1 poor, 2 good.
    """
    docs = table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    model = fit_ratings(hashed.join(table(spark, folder, "labels").withColumn("grade", grade), "doc_id")
                        .select("text", "text_hash", "grade"))
    return predict_ratings(docs, model, at_least=2).withColumn("selected", F.col("tail_probability") >= 0.5)


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that recur across documents."""
    return drop_template_lines(table(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned without the held-out quarter of ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.filter("not held_out"))
    return predict_languages(docs.drop("lang"), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same passage."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's url."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used in a mix of the corpus's size; unused ones are left out."""
    return mix(table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS) \
        .select("doc_id", "lang", "source", "copies")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of each document; good, clean labels are trusted."""
    trusted = table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return judge_texts(table(spark, folder, "documents"), trusted)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document; those of the fixed rules are counted and hashed."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(table(spark, folder, "documents")) \
        .withColumn("certain", F.filter("spans", lambda s: s["rule"]))
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(places(F.col("certain")), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
