"""Column expressions shared by the builders, checks and exporters.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID in any case: 32 hex digits, bare or grouped 8-4-4-4-12 with hyphens,
# optionally wrapped in braces or preceded by "urn:uuid:".
_HEX32 = "[0-9a-fA-F]{32}"
_GROUPED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
UUID_PATTERN = rf"^(urn:uuid:)?(\{{({_HEX32}|{_GROUPED})\}}|{_HEX32}|{_GROUPED})\z"

# Text Python's float() accepts as a number, NaN and infinities included.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# Characters stripped from both ends of a gradebook percentage such as "80.00 %".
PERCENT_TRIM = "% "

# Gradebook text meaning "not graded".
UNGRADED_MARK = "-"


def is_uuid(c: Column) -> Column:
    """True when ``c`` is a UUID string; null input gives False."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def percentage_body(text: Column) -> Column:
    """The gradebook percentage with '%' and spaces removed from both ends."""
    return F.btrim(text, F.lit(PERCENT_TRIM))


def parse_percentage(text: Column) -> Column:
    """Gradebook percentage text to a double.

    '-' (ungraded) and text that is not a number give null; 'nan' gives NaN.
    The pattern guard matters: Spark alone would also accept forms such as '80d'.
    """
    body = percentage_body(text)
    return (F.when((text != F.lit(UNGRADED_MARK)) & body.rlike(NUMBER_PATTERN),
                   body.try_cast("double")))


def grade_problem(text: Column, time_submitted: Column) -> Column:
    """The first rule a named, graded gradebook entry breaks, or null.

    Order: 'unparsable', 'nan', 'out_of_range' (below 0 or above 100),
    'missing_time'.
    """
    body = percentage_body(text)
    value = body.try_cast("double")
    parsable = F.coalesce(body.rlike(NUMBER_PATTERN), F.lit(False))
    return (F.when(~parsable, F.lit("unparsable"))
            .when(F.isnan(value), F.lit("nan"))
            .when((value < 0) | (value > 100), F.lit("out_of_range"))
            .when(time_submitted.isNull(), F.lit("missing_time")))


def course_id_from_path(path: Column) -> Column:
    """Course id encoded in an export file name: '<dir>/<course_id>.json'.

    The base name is cut at its first '.json' and read as an integer; anything
    else gives null, which callers route to quarantine.
    """
    base = F.substring_index(path, "/", -1)
    stem = F.substring_index(base, ".json", 1)
    return F.when(stem.rlike(r"^[+-]?[0-9]+$"), stem.try_cast("bigint"))


def attempt_percentage(score: Column, max_grade: Column) -> Column:
    """100 * (score / max_grade), unrounded; null for a null score or zero maximum."""
    return F.lit(100.0) * F.try_divide(score, F.when(max_grade != 0, max_grade))


def response_arms(response: Column) -> tuple[Column, Column]:
    """Split a two-arm problem response into (text, list).

    The text arm is used when it is non-empty; otherwise the list arm, which
    may be an empty list. Both are null when neither arm holds a value.
    """
    text = F.when(response.getField("string") != F.lit(""), response.getField("string"))
    items = F.when(text.isNull(), response.getField("array"))
    return text, items


def generated_uuid_namespace(salt: str) -> str:
    """Namespace UUID (as 32 hex digits) for the generated user UUIDs of one run."""
    return uuid.uuid5(uuid.NAMESPACE_OID, "learnlake-user:" + salt).hex


def generated_uuid(namespace_hex: str, *parts: Column) -> Column:
    """A name-based (version 5) UUID computed from ``parts`` inside Spark.

    Equal to Python's ``uuid.uuid5(UUID(namespace_hex), name)`` where ``name``
    joins the parts with U+001F, writing a null part as U+0000. The same inputs
    always give the same UUID, so recomputing a lost partition cannot change it.
    """
    name = F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
         .bitwiseAND(F.lit(3))).bitwiseOR(F.lit(8)).cast("string"), 10, 16))
    return F.concat(F.substring(digest, 1, 8), F.lit("-"),
                    F.substring(digest, 9, 4), F.lit("-5"),
                    F.substring(digest, 14, 3), F.lit("-"),
                    variant, F.substring(digest, 18, 3), F.lit("-"),
                    F.substring(digest, 21, 12))


MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds column, whatever the session time zone."""
    epoch_ms = _col(epoch_ms)
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_week_start(epoch_ms: Column | str) -> Column:
    """The Monday (UTC) that starts the ISO week of an epoch-milliseconds column."""
    epoch_ms = _col(epoch_ms)
    day = F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def utc_hour_start(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    epoch_ms = _col(epoch_ms)
    return F.timestamp_millis(F.floor(epoch_ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))
