"""Lines that recur across documents as instances of a template.

A fixed-depth tree sorts lines by their number of words, which spaces separate,
and then by their leading words; words with a digit are variable fields and read as ``<*>``.  In
a leaf that enough documents share, a word stays constant if enough lines have
it in that place, unless the place takes several words in lines that agree in all
others: such a place is a variable field, however often each of its words occurs.
The constants of a line, with their places, are its template.  A template of mostly constants that
occurs in enough documents is boilerplate: its first document keeps it, and
the others lose the line.  A short line is a template only of itself: all of its
words are constants, digits too.  Blank lines are left alone.

Copies of one document would make all of their lines recur.  So documents are
counted by a mark that copies and near copies share and unrelated documents
don't: the leading words of the longest line besides the counted one, or the
whole text if there is no other line.  Where many documents have the same two
longest lines but differ in others, as short posts above several long notices
do, the mark comes from the lines in which they differ most.  Copies are left to
near-duplicate removal.

Null and empty texts have no lines to drop and are returned as they are.  Rows
with equal ``doc_id`` and text count as one document.  All of it is column
expressions, joins and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored

FIELD = "<*>"
WHITE = " \t\x0b\f\r"
WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


def with_fields(line: Column) -> Column:
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, WITH_DIGIT, FIELD)).otherwise(line)


def line_heads(lines: Column, depth: int) -> Column:
    """Hashes of the different leading words of lines, from the longest line to the shortest."""
    by_length = F.sort_array(F.transform(F.filter(F.transform(lines, lambda line: F.btrim(line)), lambda line: line != ""),
                                         lambda line: F.struct(
                                             F.octet_length(line).alias("n"),
                                             F.xxhash64(with_fields(F.substring_index(line, " ", depth))).alias("head"))),
                             asc=False)
    return F.array_distinct(by_length["head"])


def marked(docs: DataFrame, depth: int, min_docs: int) -> DataFrame:
    """``docs`` (row_key, text) with ``mark`` and ``other``, the mark for lines that begin like the mark."""
    headed = docs.withColumn("heads", line_heads(F.split("text", "\n"), depth)) \
        .withColumns({"mark": F.coalesce(F.get("heads", F.lit(0)), F.lit(0).cast("long")),
                      "other": F.coalesce(F.get("heads", F.lit(1)), F.xxhash64("text"))})
    pair = ["mark", "other"]
    heads = stored(headed.filter(F.size("heads") > 2).select(*pair, "heads"), "line_heads")
    alike = stored(heads.groupBy(*pair).count().filter(F.col("count") >= min_docs).select(*pair), "alike")
    differing = stored(heads.join(alike, pair).select(*pair, F.posexplode("heads").alias("place", "head"))
                       .distinct().groupBy(*pair, "place").count().filter(F.col("count") >= min_docs)
                       .groupBy(*pair).agg(F.max_by("place", F.struct("count", -F.col("place"))).alias("place")),
                       "differing_lines")
    own = F.get("heads", F.col("place"))
    return headed.join(differing, pair, "left") \
        .select("row_key", "text", F.coalesce(own, "mark").alias("mark"),
                F.when(own.isNull(), F.col("other")).otherwise(F.col("mark")).alias("other"))


def find_template_lines(docs: DataFrame, depth: int = 3, min_words: int = 5, min_docs: int = 10,
                        min_constant: float = 0.5, min_values: int = 3) -> DataFrame:
    """(row_key, line_no, template, first): lines of recurring templates.

    ``docs`` has (row_key, text); ``first`` is the least key of the template.
    Lines of fewer than ``min_words`` words are too short to tell fields from
    constants, so only equal ones are instances of one template.  In longer ones,
    a place that takes ``min_values`` different words is variable.
    """
    head = with_fields(F.substring_index("line", " ", depth))
    gaps = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    short = gaps < min_words - 1
    numbered = (marked(docs.filter("text is not null"), depth, min_docs)
                .select("row_key", "mark", "other", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
                .withColumn("line", F.btrim("line")).filter("line != ''").withColumn("head", head)
                .withColumn("mark", F.when(F.xxhash64("head") == F.col("mark"), F.col("other")).otherwise(F.col("mark")))
                .withColumn("leaf", F.xxhash64(gaps, F.when(short, F.col("line")).otherwise(F.col("head")))))
    common = stored(numbered.select("leaf", "mark").distinct().groupBy("leaf").count()
                    .filter(F.col("count") >= min_docs).select("leaf"), "leaves")
    found = stored(numbered.join(common, "leaf").filter(F.btrim("line", F.lit(WHITE)) != "")
                   .select("row_key", "line_no", "mark", "leaf",
                           F.split(F.when(short, F.col("line")).otherwise(with_fields(F.col("line"))), " ")
                           .alias("words"))
                   .withColumn("line", F.xxhash64("words")), "leaf_lines")
    distinct = found.groupBy("leaf", "line").agg(F.count("*").alias("lines"), F.first("words").alias("words"))
    # Hashes of all words and their places; without one of them, a hash of the others.
    whole = F.aggregate(F.transform("words", lambda word, place: F.xxhash64(place, word)), F.lit(0).cast("long"),
                        lambda total, h: total.bitwiseXOR(h))
    places = stored(distinct.select("leaf", "line", "lines", (F.size("words") >= min_words).alias("long"),
                                    whole.alias("whole"), F.posexplode("words").alias("place", "word"))
                    .withColumn("others", F.col("whole").bitwiseXOR(F.xxhash64("place", "word"))).drop("whole"), "places")
    fields = stored(places.filter("long").groupBy("leaf", "place", "others").agg(F.count("*").alias("values"))
                    .filter(F.col("values") >= min_values).drop("values"), "variable_places")
    constants = places.groupBy("leaf", "place", "word").agg(F.sum("lines").alias("n")) \
        .filter((F.col("n") >= min_docs) & (F.col("word") != FIELD)).drop("n")
    size = F.count("*")
    templates = (places.join(constants.withColumn("common", F.lit(1)), ["leaf", "place", "word"], "left")
                 .join(fields.withColumn("field", F.lit(True)), ["leaf", "place", "others"], "left")
                 .withColumn("constant", F.when(F.col("field").isNull() | ~F.col("long"), F.col("common")))
                 .groupBy("leaf", "line")
                 .agg(F.count("constant").alias("n"), size.alias("size"),
                      F.array_sort(F.collect_list(F.struct(
                          "place", F.when(F.col("constant") == 1, F.col("word")).otherwise(FIELD).alias("word"))))
                      .alias("words"))
                 .filter(F.col("n") >= min_constant * F.col("size"))
                 .select("leaf", "line", F.array_join("words.word", " ").alias("template")))
    instances = stored(found.drop("words").join(templates, ["leaf", "line"]), "template_lines")
    # Stored, so that the join below can split a template that very many lines have.
    recurring = stored(instances.groupBy("template", "mark").agg(F.min("row_key").alias("first"))
                       .groupBy("template").agg(F.count("*").alias("docs"), F.min("first").alias("first"))
                       .filter(F.col("docs") >= min_docs), "recurring_templates")
    return instances.join(recurring, "template").select("row_key", "line_no", "template", "first")


def drop_template_lines(docs: DataFrame, depth: int = 3, min_words: int = 5, min_docs: int = 10,
                        min_constant: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text, ...) without recurring lines, and n_lines, n_dropped.

    The first document of a template is the one with the smallest ``doc_id``.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").cast("long").alias("id"),
                   F.xxhash64(F.col("text").cast("string")).alias("text"))
    text = F.col("text").cast("string")
    keyed = docs.withColumns({"_key": key, "_lines": F.split(text, "\n")})
    dropped = (find_template_lines(keyed.select(F.col("_key").alias("row_key"), text.alias("text")),
                                   depth, min_words, min_docs, min_constant)
               .filter("row_key != first").groupBy(F.col("row_key").alias("_key"))
               .agg(F.collect_set("line_no").alias("_dropped")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_dropped", F.array()))
    # The lines are cut before the join, so that picking one doesn't cut the text again.
    joined = keyed.drop("text").alias("a").join(
        dropped.alias("b"), F.col("a._key").eqNullSafe(F.col("b._key")), "left").select("a.*", "_dropped")
    return joined.withColumns({
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        "text": F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")}) \
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
