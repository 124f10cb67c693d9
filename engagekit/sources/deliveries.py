"""Ingest of delivered CSV files held as text lines.

Catalogue exports carry a header line and 18 fields per line; log
deliveries are headerless with 5 fields.  Each line is checked on its own
(field count after unquoting, integer, date and decimal fields), so bad
lines are quarantined with their file and line number while good lines load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.sources import csv_lines as csv
from engagekit.sources.tables import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA

CATALOGUE_INTEGER_FIELDS = {
    "appid": "bigint", "english": "int", "required_age": "int", "achievements": "int",
    "positive_ratings": "bigint", "negative_ratings": "bigint",
    "average_playtime": "int", "median_playtime": "int",
}
LOG_FIELDS = ["userid", "name", "purchase_play", "hours", "dummy"]
LOG_OUTPUT_COLUMNS = ["file_name", "line_no", "userid", "name", "purchase_play", "hours", "dummy"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _first_failure(checks: list[tuple[str, object]]):
    """The label of the first failing check, or null when all pass."""
    expr = None
    for label, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)) if expr is None else \
            F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_ok", csv.well_formed(F.col("line"))) \
                .withColumn("_f", F.when(F.col("_ok"), csv.split_fields(F.col("line"))))


# Catalogue exports ------------------------------------------------------

def _catalogue_checked(lines: DataFrame) -> DataFrame:
    """Data lines of the exports with a ``reason`` (null when valid) and fields."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != F.lit("")))
    df = _with_fields(data)
    n = len(CATALOGUE_COLUMNS)
    field = {c: F.get(F.col("_f"), i) for i, c in enumerate(CATALOGUE_COLUMNS)}
    checks = [("malformed quoting", F.col("_ok")),
              (f"expected {n} fields", F.size("_f") == n)]
    for c, t in CATALOGUE_INTEGER_FIELDS.items():
        checks.append((f"{c} not an integer", csv.is_integer(field[c], t)))
    rd = field["release_date"]
    checks.append(("release_date not a date", (rd == "") | csv.iso_date(rd).isNotNull()))
    pr = field["price"]
    checks.append(("price not a decimal", (pr == "") | csv.is_decimal(pr)))
    return df.withColumn("reason", _first_failure(checks))


def _catalogue_values(df: DataFrame) -> list:
    out = []
    for i, f in enumerate(CATALOGUE_SCHEMA.fields):
        text = csv.empty_to_null(F.get(F.col("_f"), i))
        if f.name == "release_date":
            value = csv.iso_date(text)
        elif f.name in CATALOGUE_INTEGER_FIELDS or f.name == "price":
            value = text.try_cast(f.dataType)
        else:
            value = text
        out.append(value.cast(f.dataType).alias(f.name))
    return out


def parse_catalogue_exports(lines: DataFrame) -> DataFrame:
    """Valid export lines as typed catalogue rows, with their file and line number."""
    checked = _catalogue_checked(lines).where(F.col("reason").isNull())
    return checked.select("file_name", "line_no", *_catalogue_values(checked))


def catalogue_export_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation, with the raw text and a reason."""
    return (_catalogue_checked(lines).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def upsert_catalogue(catalogue: DataFrame, parsed_exports: DataFrame) -> DataFrame:
    """Merge export rows into the catalogue by appid.

    An appid with export rows takes the values of its latest row by
    (file_name, line_no) in binary order; new appids are added; others keep
    their catalogue row.  Base and exports are one union reduced per appid,
    so the merge is a single aggregate and rerunning it on its own output
    with the same exports changes nothing.
    """
    cols = CATALOGUE_COLUMNS
    base = catalogue.select(*cols, F.struct(F.lit(0).alias("src"), F.lit("").alias("f"),
                                            F.lit(0).cast("bigint").alias("l")).alias("_v"))
    upd = parsed_exports.select(*cols, F.struct(F.lit(1).alias("src"),
                                                F.col("file_name").alias("f"),
                                                F.col("line_no").alias("l")).alias("_v"))
    rest = [c for c in cols if c != "appid"]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("_v"))
    return (base.unionByName(upd).groupBy("appid").agg(best.alias("_row"))
            .select("appid", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def ingest_catalogue_exports(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """The merged catalogue after applying every valid export line."""
    return upsert_catalogue(catalogue, parse_catalogue_exports(lines))


def catalogue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change feed between two catalogue versions: inserts and updates by appid.

    ``changed_columns`` lists the columns that differ (null equals null) in
    catalogue column order, empty for an insert.  Unchanged appids give no row.
    """
    rest = [c for c in CATALOGUE_COLUMNS if c != "appid"]
    b = before.select("appid", *[F.col(c).alias(f"_b_{c}") for c in rest],
                      F.lit(True).alias("_seen"))
    joined = after.join(b, "appid", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c))
                               for c in rest]), lambda x: x.isNotNull())
    changed = F.when(F.col("_seen").isNull(), F.array().cast("array<string>")).otherwise(diffs)
    return (joined.select("appid",
                          F.when(F.col("_seen").isNull(), F.lit("insert"))
                           .otherwise(F.lit("update")).alias("change"),
                          changed.alias("changed_columns"))
            .where((F.col("change") == "insert") | (F.size("changed_columns") > 0)))


# Log deliveries --------------------------------------------------------

def _log_checked(lines: DataFrame) -> DataFrame:
    # Copies of one (file_name, line_no) are loaded once.  Lines sharing
    # (file_name, line_no) are copies, so a distinct over the three columns
    # keeps one of each: a hash aggregate with the text as a key, reduced in
    # every task before the shuffle, where a first-row pick would sort.
    df = _with_fields(lines.select("file_name", "line_no", "line").distinct())
    field = {c: F.get(F.col("_f"), i) for i, c in enumerate(LOG_FIELDS)}
    checks = [("malformed quoting", F.col("_ok")),
              ("expected 5 fields", F.size("_f") == 5),
              ("userid not an integer", csv.is_integer(field["userid"], "bigint")),
              ("hours not a decimal", csv.is_decimal(field["hours"])),
              ("dummy not an integer", csv.is_integer(field["dummy"], "int"))]
    return df.withColumn("reason", _first_failure(checks))


def parse_log_deliveries(lines: DataFrame, loaded_files: DataFrame | None = None) -> DataFrame:
    """Typed log rows, one per valid (file_name, line_no).

    Text is kept byte for byte (an empty field reads as null); an unknown
    action such as ``refund`` is still a valid line.  Files listed in
    ``loaded_files`` (a frame with a ``file_name`` column) are skipped, so a
    file already loaded is not appended again.
    """
    if loaded_files is not None:
        lines = lines.join(loaded_files.select("file_name").distinct(), "file_name", "left_anti")
    checked = _log_checked(lines).where(F.col("reason").isNull())
    f = F.col("_f")
    return checked.select(
        "file_name", "line_no",
        F.get(f, 0).try_cast("bigint").alias("userid"),
        F.get(f, 1).alias("name"),
        F.get(f, 2).alias("purchase_play"),
        F.get(f, 3).try_cast("double").alias("hours"),
        F.get(f, 4).try_cast("int").alias("dummy"))


def log_delivery_rejects(lines: DataFrame) -> DataFrame:
    return (_log_checked(lines).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))
