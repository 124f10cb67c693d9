"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed rules find the spans whose form and checks leave no doubt.  They miss what is
written otherwise, such as a number that stands right behind another one or was
copied with a wrong digit.  So wider patterns propose more spans, which may overlap,
and boosted trees judge them by form and context.

The trees learn which proposed spans the rules confirm.  As the rules confirm only a
part of the true ones, the share among the spans that score alike is compared with
the usual share among confirmed spans: one is selected if at least half of its
equals must be true.  Both shares are measured on spans that the trees didn't learn
from.  A kind that the rules never confirm gets no more spans.

Places count code points from 0; the end is exclusive.  Null and empty texts have no
spans.  Rows are judged one by one: repeated rows get equal results, and ``doc_id``
may be null.  Patterns run over whole texts and never try a run of characters twice,
so a very long word takes no more time than a long text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.stages import stored

KINDS = ["email", "ip", "card", "phone"]

RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

PROPOSALS = {
    "email": r"(?<![^\s<>()\[\]:;,\"'])[^\s<>()\[\]:;,\"'@]{1,64}+@[^\s<>()\[\]:;,\"'@]{1,255}+",
    "ip": r"(?<![0-9])[0-9]{1,4}(?:[.,:][0-9]{1,4}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+|00)?[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9])",
}

FEATURES = ["kind", "length", "digits", "runs", "letters", "dots", "plus", "brackets", "letter_before", "digit_before",
            "letter_after", "digit_after"]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a text of digits is right."""
    from_last = F.split(F.reverse(number), "")
    values = F.transform(from_last, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def confirmed(kind: Column, text: Column) -> Column:
    """Whether a span that a rule's pattern fits passes the rule's check."""
    size = F.length(digits(text))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", text.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(size.between(13, 19), luhn(digits(text))).otherwise(False))
            .when(kind == "phone", size.between(9, 15)).otherwise(True))


def pieces(text: Column, pattern: str) -> Column:
    """The text as an array of matches, each with the length of what stands before it and its ends."""
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(cut, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.substring(p["gap"], -1, 1).alias("before"),
        F.substring(p["gap"], 1, 1).alias("head"), p["match"].alias("match")))


def proposed_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (row, doc_id), and the spans of all patterns.

    Spans have row, kind, rule (whether a rule's pattern found it), start, end,
    match, before and after (the characters beside it).
    """
    text = F.col("text").cast("string")
    needed = {kind: text.contains("@") if kind == "email" else text.rlike("[0-9]") for kind in KINDS}
    columns = {f"{name}_{kind}": F.when(needed[kind], pieces(text, patterns[kind]))
               for name, patterns in (("rule", RULES), ("wide", PROPOSALS)) for kind in KINDS}
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                              *[c.alias(name) for name, c in columns.items()]), "span_pieces")
    patterns = F.explode(F.array(*[F.struct(F.lit(name.startswith("rule")).alias("rule"), F.lit(name[5:]).alias("kind"),
                                            F.col(name).alias("pieces")) for name in columns]))
    found = (rows.select("row", patterns.alias("p")).filter(F.size("p.pieces") > 1)
             .select("row", "p.rule", "p.kind", F.posexplode("p.pieces").alias("i", "piece")))
    in_text = Window.partitionBy("row", "kind", "rule").orderBy("i")
    length = F.coalesce(F.length("piece.match"), F.lit(0))
    spans = (found.withColumns({"end": F.sum(F.col("piece.gap") + length).over(in_text),
                                "after": F.lead("piece.head").over(in_text)})
             .filter("piece.match is not null")
             .select("row", "kind", "rule", (F.col("end") - length).alias("start"), "end", "piece.match", "piece.before",
                     "after"))
    return rows.select("row", "doc_id"), spans


def with_features(spans: DataFrame) -> DataFrame:
    """``spans`` with their form and context as numbers."""
    match = F.col("match")

    def count(pattern: str) -> Column:
        return F.regexp_count(match, F.lit(pattern)).cast("double")

    return spans.withColumns({
        "kind_name": F.col("kind"), "kind": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"),
        "length": F.length("match").cast("double"), "digits": count("[0-9]"), "runs": count("[0-9]+"),
        "letters": count(r"\p{L}"), "dots": count(r"\."), "plus": count(r"^\+"), "brackets": count(r"[()]"),
        "letter_before": F.col("before").rlike(r"\p{L}").cast("double"),
        "digit_before": F.col("before").rlike("[0-9]").cast("double"),
        "letter_after": F.col("after").rlike(r"\p{L}").cast("double"),
        "digit_after": F.col("after").rlike("[0-9]").cast("double")})


def selected_spans(wide: DataFrame, trees: int = 10, depth: int = 4) -> DataFrame:
    """Those of the proposed spans (row, kind, start, end, match, before, after) that are personal data.

    Trees and thresholds come from all different spans.  Those of equal form and
    context are one weighted row, so there are far fewer rows than spans.
    """
    rule = F.lit(False)
    for kind in KINDS:
        rule = F.when(F.col("kind") == kind, F.col("match").rlike(f"^(?:{RULES[kind]})$")).otherwise(rule)
    spans = stored(with_features(wide.withColumn(
        "label", (rule & confirmed(F.col("kind"), F.col("match"))).cast("double"))), "proposed_spans")
    different = spans.select("kind_name", "match", "label", *FEATURES).distinct()
    forms = stored(different.withColumn("held_out", F.pmod(F.xxhash64("match", F.lit(1)), F.lit(2)) == 1)
                   .groupBy("held_out", "kind_name", "label", *FEATURES).agg(F.count("*").cast("double").alias("n")),
                   "span_forms")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = forms.filter("not held_out")
    if learned.select("label").distinct().count() < 2:
        return spans.limit(0).select("row", F.col("kind_name").alias("kind"), "start", "end")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="n").fit(assembler.transform(learned))

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(assembler.transform(rows)).withColumn("score", vector_to_array("probability")[1])

    checked = stored(scored(forms.filter("held_out")).select("kind_name", "score", "label", "n"), "span_scores")
    chosen = F.lit(False)
    for kind in KINDS:
        threshold = least_score(checked.filter(F.col("kind_name") == kind))
        if threshold is not None:
            chosen = chosen | ((F.col("kind_name") == kind) & (F.col("score") >= threshold))
    return scored(spans).filter(chosen).select("row", F.col("kind_name").alias("kind"), "start", "end")


def least_score(checked: DataFrame) -> float | None:
    """The least score at which half of the spans must be true; none if the rules confirm no span.

    ``checked`` has score, label (1 if confirmed) and n (spans).
    """
    if not checked.filter("label = 1").head(1):
        return None
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n").fit(checked)
    usual = curve.transform(checked.filter("label = 1")).agg(F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).first()[0]
    return min(score for score, share in zip(curve.boundaries, curve.predictions) if share >= usual / 2)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``spans``: kind, start, end, rule.

    ``rule`` tells whether a fixed rule found the span.  Spans are in the order of
    ``KINDS``, then of start; selected ones don't overlap those of a rule of their kind.
    """
    rows, spans = proposed_spans(docs)
    spans = stored(spans, "spans")
    certain = stored(spans.filter("rule").filter(confirmed(F.col("kind"), F.col("match")))
                     .select("row", "kind", "start", "end", "rule"), "certain_spans")
    more = selected_spans(spans.filter("not rule").drop("rule")).withColumn("rule", F.lit(False))
    by_start = Window.partitionBy("row", "kind").orderBy("start", F.desc("rule"))
    earlier = F.max(F.when(F.col("rule"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(F.col("rule"), F.col("start"))).over(
        Window.partitionBy("row", "kind").orderBy(F.desc("start"), "rule").rowsBetween(Window.unboundedPreceding, -1))
    kept = (certain.unionByName(more).withColumns({"earlier": earlier, "later": next_start})
            .filter("rule or (coalesce(earlier <= start, true) and coalesce(later >= end, true))"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        number.alias("number"), "start", "end", "kind", "rule"))).alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:long,end:long,rule:boolean>>")
    return rows.join(listed, "row", "left").select("doc_id", F.coalesce(F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"),
        s["rule"].alias("rule"))), none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind in angle brackets; of overlapping ones the first stays."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(ordered, start, lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int")),
                                       F.lit("<"), s["kind"], F.lit(">")).alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
