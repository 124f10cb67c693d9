"""Allow or block urls by host and path rules, and by a model for the rest.

The rules label the urls that they fit: blocked or allowed.  Gradient-boosted
trees learn from these labels alone which lexical features blocked urls have,
and judge the urls that no rule fits.  The features are length, depth, share of digits,
entropy of the characters, number of parameters, how common the host's suffix
is, and which share of its urls with a rule is blocked; for a suffix without
such urls, it is the share among all urls with a rule.

Null urls and urls without ``://`` have an empty host and path; no rule fits
them.  Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "suffix_urls"]


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str               # allow or block


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), F.coalesce(path, F.lit(""))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) \
            & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with all features but those of the suffix, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    characters = F.array_distinct(F.split(url, ""))

    def part(c: Column) -> Column:
        share = (length - F.length(F.replace(url, c, F.lit("")))) / length
        return F.when((c == "") | (share <= 0), 0.0).otherwise(-share * F.log2(share))

    entropy = F.aggregate(characters, F.lit(0.0), lambda total, c: total + part(c))
    return urls.withColumns({
        "length": length.cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.when(length > 0, F.regexp_count(url, F.lit("[0-9]")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = 20_000, trees: int = 8,
               depth: int = 3) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with host, path, rule, verdict and blocked.

    ``blocked`` is the model's probability of a block.  The suffix
    counts cover all urls; the trees are fitted on about ``sample`` urls that a
    rule fits, drawn by a hash of the url; urls with equal features are one
    weighted row.  If the rules block none or all of these, there is nothing to
    learn, and urls without a rule are allowed.
    """
    url = F.col("url").cast("string")
    host, path = url_parts(url)
    ruled = (pages.select("page_id", url.alias("url")).withColumns({"host": host, "path": path})
             .withColumn("fit", fitting_rule(rules)).select("page_id", "url", "host", "path", "fit.*")
             .withColumn("label", (F.col("verdict") == "block").cast("double")))
    featured = lexical_features(ruled)
    suffixes = featured.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_urls"),
                                              F.avg("label").alias("suffix_blocked"))
    overall = featured.agg(F.avg("label")).first()[0] or 0.0
    featured = stored(featured.join(suffixes.fillna(overall, "suffix_blocked"), "suffix"), "url_features")
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / float(1 << 30)
    ruled = featured.filter("label is not null")
    labelled = stored(ruled.filter(drawn < sample / max(1, ruled.count()))
                      .groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("urls")).coalesce(4),
                      "url_sample")
    known = F.coalesce("verdict", F.lit("allow"))
    if labelled.select("label").distinct().count() < 2:
        return featured.select("page_id", "host", "path", "rule", known.alias("verdict"),
                               F.lit(None).cast("double").alias("blocked"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="urls") \
        .fit(assembler.transform(labelled))
    return (model.transform(assembler.transform(featured))
            .withColumn("blocked", vector_to_array("probability")[1])
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("verdict").isNull() & (F.col("blocked") > 0.5), "block").otherwise(known)
                    .alias("verdict"), "blocked"))
