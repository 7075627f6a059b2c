"""Parsing delivered patient export lines into typed check-up rows.

Each delivered file arrives as rows (source_file, line_no, line, received_at). Line 1
is the file's header and gives the field order. Every line is classified as header,
valid, skipped (blank or a repeated header) or invalid (quarantined with a reason),
all with built-in string functions: the header of each file is joined to its lines,
fields are split and trimmed, and validation is a set of regular expressions.

The header table has one row per file. It is broadcast when its row count is
within a checked bound; otherwise the join shuffles by file, and adaptive skew
handling splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.schema import CHECKUP_COLUMNS, EXPORT_FIELDS, RAW_TYPES

# Headers broadcast to the line join up to this many files.
BROADCAST_HEADERS = 200_000

INT_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
NAN_PATTERN = r"^(?i)nan\z"

PARSED_COLUMNS = (
    ["record_id"] + [c for c in EXPORT_FIELDS[1:]] + ["source_file", "line_no", "received_at"]
)


def _without_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _normalised_names(line: Column) -> Column:
    """Header-style normalisation: no byte-order mark or trailing CR, names trimmed, lower case."""
    text = F.regexp_replace(_without_cr(line), r"^\x{FEFF}", "")
    return F.transform(F.split(text, ";", -1), lambda x: F.lower(F.trim(x)))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: (source_file, names, header_ok, pos_<field>...)."""
    head = lines.where(F.col("line_no") == 1).select(
        "source_file", _normalised_names(F.col("line")).alias("names")
    )
    wanted = F.array(*[F.lit(f) for f in EXPORT_FIELDS])
    ok = (F.size("names") == len(EXPORT_FIELDS)) & (
        F.size(F.array_intersect("names", wanted)) == len(EXPORT_FIELDS)
    )
    # 1-based position of each field in the header; NULL when the header lacks it.
    positions = [
        F.nullif(F.array_position("names", F.lit(f)).cast("int"), F.lit(0)).alias(f"pos_{f}")
        for f in EXPORT_FIELDS
    ]
    return head.select(
        "source_file", "names", F.array_join("names", ";").alias("header_text"),
        ok.alias("header_ok"), *positions,
    )


def _canonical_text(line: Column) -> Column:
    """A line normalised like a header, as one string: no byte-order mark or trailing CR,
    spaces around ';' and at both ends removed, lower case."""
    text = F.regexp_replace(_without_cr(line), r"^\x{FEFF}", "")
    return F.lower(F.regexp_replace(F.trim(text), " *; *", ";"))


def _int_ok(v: Column, dtype: str) -> Column:
    return v.rlike(INT_PATTERN) & v.try_cast(dtype).isNotNull()


def _value_ok(f: str, v: Column) -> Column:
    """The field's text is acceptable: an integer id; other integers or a number, or empty."""
    if f == "id":
        return _int_ok(v, "bigint")
    empty = v == F.lit("")
    if f == "weight":
        return empty | v.rlike(NUMBER_PATTERN) | v.rlike(NAN_PATTERN)
    return empty | _int_ok(v, "int")


def _typed(f: str, v: Column) -> Column:
    present = F.when(v != F.lit(""), v)
    if f == "id":
        return present.try_cast("bigint")
    if f == "weight":
        return F.when(present.rlike(NAN_PATTERN), F.lit(float("nan"))).otherwise(present.try_cast("double"))
    return present.try_cast(RAW_TYPES[f].simpleString())


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every line with its status and, for valid lines, typed values.

    Columns: source_file, line_no, line, received_at, status ('header', 'valid',
    'skipped' or 'invalid'), reason (for invalid lines), and the 13 typed fields
    (id as record_id). Verbatim repeated lines are classified each time.

    The work is staged in projections (field texts, then per-field checks, then the
    status, then typed values) so each check runs once per line; a single projection
    would re-evaluate the checks inside every typed column's condition.
    """
    if headers is None:
        headers = file_headers(lines)
    n_files = headers.count()
    side = F.broadcast(headers) if n_files <= BROADCAST_HEADERS else headers
    body = lines.join(side, "source_file", "left")
    stripped = _without_cr(F.col("line"))
    parts = F.split(stripped, ";", -1)
    texts = body.select(
        "source_file", "line_no", "line", "received_at", "header_ok",
        F.col("names").isNull().alias("no_header"),
        (F.col("line_no") == 1).alias("is_header"),
        stripped.rlike(r"^\s*\z").alias("blank"),
        F.coalesce(_canonical_text(F.col("line")) == F.col("header_text"), F.lit(False)).alias("repeat"),
        F.size(parts).alias("n_fields"),
        *[F.trim(F.try_element_at(parts, F.col(f"pos_{f}"))).alias(f"v_{f}") for f in EXPORT_FIELDS],
    )
    checked = texts.select(
        "*", *[F.coalesce(_value_ok(f, F.col(f"v_{f}")), F.lit(False)).alias(f"ok_{f}") for f in EXPORT_FIELDS]
    )
    field_problem = F.coalesce(
        *[F.when(~F.col(f"ok_{f}"), F.lit(f"bad {f}")) for f in EXPORT_FIELDS]
    )
    reason = (
        F.when(F.col("is_header"), F.lit(None))
        .when(F.col("no_header"), F.lit("file has no header line"))
        .when(~F.col("header_ok"), F.lit("header does not name each field once"))
        .when(F.col("blank") | F.col("repeat"), F.lit(None))
        .when(F.col("n_fields") != len(EXPORT_FIELDS), F.lit("wrong number of fields"))
        .otherwise(field_problem)
    )
    status = (
        F.when(F.col("is_header"), F.lit("header"))
        .when(F.col("no_header") | ~F.col("header_ok"), F.lit("invalid"))
        .when(F.col("blank") | F.col("repeat"), F.lit("skipped"))
        .when(F.col("reason").isNotNull(), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    judged = checked.select("*", reason.alias("reason")).select("*", status.alias("status"))
    valid = F.col("status") == F.lit("valid")
    return judged.select(
        "source_file", "line_no", "line", "received_at", "status", "reason",
        *[F.when(valid, _typed(f, F.col(f"v_{f}"))).alias("record_id" if f == "id" else f)
          for f in EXPORT_FIELDS],
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of valid lines, in parsed-row layout."""
    return classified.where(F.col("status") == "valid").select(*PARSED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    return classified.where(F.col("status") == "invalid").select(
        "source_file", "line_no", "line", "received_at", "reason"
    )


def file_report(classified: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: lines, header_ok, valid, skipped and invalid line counts."""
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if((F.col("status") == "invalid") & (F.col("line_no") != 1)).alias("invalid"),
    )
    ok = headers.select("source_file", "header_ok")
    return counts.join(ok, "source_file", "left").select(
        "source_file", "lines", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        "valid", "skipped", "invalid",
    )


def site_of(source_file: Column) -> Column:
    """The sending clinic: second '/'-separated segment of the file path."""
    return F.split_part(source_file, F.lit("/"), F.lit(2))


def as_checkup_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows in the check-up table layout; examined_at is unknown (NULL)."""
    with_site = parsed.select(
        "*", site_of(F.col("source_file")).alias("site_code"),
        F.lit(None).cast("timestamp").alias("examined_at"),
    )
    return with_site.select(*CHECKUP_COLUMNS)
