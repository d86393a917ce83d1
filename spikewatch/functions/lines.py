"""Column expressions for the job's text formats.

Input line (one topic record value)::

    id,clientId,mcc,dd/MM/yyyy HH:mm:ss,amount

No quoting; the line is split at every comma, trailing empty fields are
dropped, extra fields are ignored. All checks are JVM-side expressions so
validation stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign and ASCII digits (the id field, after the range check below).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Two-digit day, month, hour, minute, second and a four-digit year.
TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Decimal number with optional exponent and d/D/f/F suffix, or NaN / Infinity, with optional sign;
# characters at or below U+0020 may stand around it.
AMOUNT_PATTERN = (r"^[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
                  r"[\x00-\x20]*\z")
# Characters at or below U+0020 at either end.
CONTROL_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Reasons for rejecting a record, in the order they are checked.
REASONS = ("null_value", "bad_utf8", "too_few_fields", "bad_id", "bad_time", "bad_amount")

MS_PER_DAY = 86_400_000


def decoded(value: Column) -> Column:
    """Record bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value)


def fields(line: Column) -> Column:
    """Split at every comma and drop trailing empty fields."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(parts: Column, i: int) -> Column:
    """1-based field ``i`` of ``parts``, null when missing."""
    return F.get(parts, i - 1)


def parse_int32(text: Column) -> Column:
    """Optional sign and ASCII digits within the 32-bit range, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_event_time_ms(text: Column) -> Column:
    """Epoch milliseconds of ``dd/MM/yyyy HH:mm:ss`` read as UTC, else null.

    The date part goes through the zone-free ``DATE`` type and the time of day
    is added arithmetically, so the session time zone plays no part. Impossible
    dates (31/02) and hours above 23 are rejected rather than rolled over.
    Once the shape is checked the parts sit at fixed positions.
    """
    ok = text.rlike(TIME_PATTERN)
    hh = F.substring(text, 12, 2).cast("long")
    mi = F.substring(text, 15, 2).cast("long")
    ss = F.substring(text, 18, 2).cast("long")
    date = F.try_to_date(F.substring(text, 1, 10), "dd/MM/yyyy")
    in_range = (hh <= 23) & (mi <= 59) & (ss <= 59)
    ms = F.unix_date(date).cast("long") * F.lit(MS_PER_DAY) + ((hh * 60 + mi) * 60 + ss) * 1000
    return F.when(ok, F.when(in_range, ms))


def parse_amount(text: Column) -> Column:
    """The amount field as a double, following Java's decimal-literal rules, else null.

    The cast reads such literals itself, with the characters around them; the pattern keeps out what else it takes.
    """
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def annotate(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed fields and the rejection reason of a record value column.

    Adds ``_line`` (decoded text), ``id``, ``client_id``, ``mcc``,
    ``event_time_ms``, ``amount`` (null where they do not parse) and
    ``reason``, the first failed check (null for a valid record). Each step is
    its own projection, so the line is decoded and split once per record.
    """
    v = F.col(value)
    df = df.select("*", decoded(v).alias("_line"), F.is_valid_utf8(v).alias("_utf8"))
    df = df.select("*", fields(F.col("_line")).alias("_parts"))
    parts = F.col("_parts")
    df = df.select("*", parse_int32(field(parts, 1)).alias("id"), field(parts, 2).alias("client_id"),
                   field(parts, 3).alias("mcc"), parse_event_time_ms(field(parts, 4)).alias("event_time_ms"),
                   parse_amount(field(parts, 5)).alias("amount"))
    reason = (F.when(v.isNull(), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("bad_utf8"))
              .when(F.size(parts) < 5, F.lit("too_few_fields"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("event_time_ms").isNull(), F.lit("bad_time"))
              .when(F.col("amount").isNull(), F.lit("bad_amount")))
    return df.select("*", reason.alias("reason")).drop("_utf8", "_parts")


# A CSV field: double-quoted (quotes doubled inside) or unquoted without a leading quote.
CSV_FIELD = r'"(?:[^"]|"")*"|(?!")[^,]*'
CSV_LINE = rf"^(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*\z"


def csv_fields(line: Column) -> Column:
    """CSV fields of a line: quotes removed, doubled quotes made single.

    Null when the line does not follow the grammar (for example an unclosed quote).
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_FIELD})"), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(CSV_LINE), unquoted)
