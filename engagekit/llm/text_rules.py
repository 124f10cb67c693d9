"""Quality rules: repetition counts and a log-likelihood ratio for every text.

The ratio compares two multinomials over hashed word n-grams (single words and
pairs): one counted in trusted texts, one in the whole corpus.  A text's score
is the mean log ratio of its n-grams, so its length doesn't matter, and a fixed
threshold decides.  All of it is column expressions.

Null and empty texts have no words, all counts 0, and fail the base rules.
Rows are judged one by one, so repeated rows get equal results; a repeated
``doc_id`` is trusted if any of its labels is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored

OTHER_SPACES = "\t\n\x0b\f\r"
BUCKETS = 10_000


def word_array(text: Column) -> Column:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a text; none if it is null.

    Replacing the other white space first lets the text be cut at a plain
    character, which takes a fraction of the time of a pattern.
    """
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for space in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def shift(direction: str, x: Column, bits: Column) -> Column:
    return F.call_function(f"shift{direction}", x, bits)


def base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with words, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    For the last, each 3-word window is one number: its hash, whose lowest bits
    are replaced by its place.  Sorting these brings equal windows together
    without leaving the row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words, bits, windows = F.col("words"), F.col("place_bits"), F.col("windows")
    last = F.size("words") - 3

    def numbered(i: Column) -> Column:
        code = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.coalesce(shift("left", shift("right", code, bits), bits) + i, F.lit(0).cast("long"))

    def place(x: Column) -> Column:
        return x - shift("left", shift("right", x, bits), bits)

    def repeats(i: Column) -> Column:
        return shift("right", F.get(windows, i), bits) == shift("right", F.get(windows, i + 1), bits)

    both = F.flatten(F.transform(F.col("repeated"), lambda i: F.array(F.get(windows, i), F.get(windows, i + 1))))
    covered = F.flatten(F.transform(F.array_distinct(both), lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    return (docs.withColumn("words", word_array(F.col("text")))
            .withColumn("lines", lines)
            .withColumns({"n_words": F.size("words").cast("long"),
                          "word_chars": F.length(F.array_join("words", "")).cast("long"),
                          "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                          "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                          "place_bits": F.length(F.bin(F.size("words")))})
            .withColumn("windows", F.when(last >= 1, F.sort_array(F.transform(F.sequence(F.lit(0), last), numbered))))
            .withColumn("repeated", F.when(last >= 1, F.filter(F.sequence(F.lit(0), last - 1), repeats)))
            .withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))
            .drop("lines", "windows", "repeated", "place_bits"))


def gram_buckets(words: Column) -> Column:
    """Hashed single words and pairs of neighbours."""
    return F.concat(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS))),
                    F.transform(words, lambda word, i: F.pmod(F.xxhash64(word, F.get(words, i + 1)), F.lit(BUCKETS))))


def log_ratios(docs: DataFrame, trusted: DataFrame, sample: int = 20_000) -> list[float]:
    """log(trusted share / corpus share) of each hashed n-gram, over all texts.

    ``trusted`` has the ``doc_id`` of trusted texts.  Corpus counts cover every
    text; trusted counts cover about ``sample`` trusted texts, drawn by a hash
    of the id.  So few ids reach every task, and no text is shuffled.  Shares are smoothed by
    one count a bucket on average, spread as in the corpus, so n-grams that
    trusted texts never use count against a text and rare ones hardly matter.
    """
    ids = trusted.filter("doc_id is not null").select("doc_id").distinct()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < sample / max(1, ids.count())
    marks = stored(ids.filter(drawn).withColumn("trusted", F.lit(1)), "trusted_sample")
    counts = (docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id", "left")
              .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), word_array(F.col("text")).alias("words"))
              .select("trusted", F.explode(gram_buckets(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("t")))
    counts = stored(counts, "gram_counts")
    total = F.broadcast(counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t")))
    share = F.col("n") / F.col("all_n")
    rows = counts.crossJoin(total).select(
        "bucket", F.log((F.col("t") + BUCKETS * share) / (F.col("all_t") + BUCKETS) / share).alias("ratio")).collect()
    ratios = [0.0] * BUCKETS
    for row in rows:
        ratios[row["bucket"]] = row["ratio"]
    return ratios


def judge_texts(docs: DataFrame, trusted: DataFrame, min_ratio: float = -0.08) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its counts, mean log ratio and verdict.

    ``base_failed``: fewer than 50 words, or over half of the words inside
    repeated 3-word windows.  ``kept``: passes that and reaches ``min_ratio``.
    """
    docs = docs.select("doc_id", "text")
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in log_ratios(docs, trusted))), ",").cast("array<double>")
    words = F.col("words")

    def ratio(*grams: Column) -> Column:
        return F.get(ratios, F.pmod(F.xxhash64(*grams), F.lit(BUCKETS)).cast("int"))

    total = F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), F.lit(0.0), lambda total, i: total
                        + ratio(F.get(words, i)) + ratio(F.get(words, i), F.get(words, i + 1)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (base_measures(docs)
            .withColumn("log_ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(F.col("log_ratio") >= min_ratio, F.lit(False)))
            .drop("words", "text"))
