"""Column expressions shared by every layer.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values the pipeline writes when a source has no better value.
UNKNOWN_TITLE = "Unknown Title"
CHANNEL = "On-Site Embedded Channel"
EPOCH_TEXT = "1970-01-01T00:00:00Z"

# Defaults for a silver field whose source column is absent from the whole input.
ABSENT_FIELD_DEFAULTS = {
    "media_id": "unknown_media",
    "title": "Untitled Video",
    "visitor_id": "anonymous_visitor",
    "ip_address": "127.0.0.1",
    "country": "US",
    "watched_percent": 100.0,
}

# Separator between the parts of the surrogate key.
KEY_SEPARATOR = "||"

# Fixed fact measures: the event feed carries no play or watch-time measurements,
# so every silver event counts as one play of 45 seconds at full play rate.
PLAY_COUNT = 1
PLAY_RATE = 1.0
TOTAL_WATCH_TIME = 45

# Dotted IPv4 text with four decimal octets of 0-255, nothing after (not even a
# newline); group 1 is the first three.
IPV4_PATTERN = (
    r"^((?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3})"
    r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\z"
)

# A date, or a date and a time of day with or without an offset; nothing before or after.
ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
DECIMAL_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def col_or_null(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def iso_instant(text: str | Column) -> Column:
    """ISO-8601 text to a timestamp; honours Z, numeric offsets and fractions.

    Empty or unreadable text gives NULL instead of an error (ANSI mode raises on
    a plain cast), and so do shortened dates or times and names of time zones.
    """
    text = col_or_null(text)
    return F.when(text.cast("string").rlike(ISO_8601), text.try_cast("timestamp"))


def lenient_double(text: str | Column) -> Column:
    """Decimal text to a double; NULL for empty, non-numeric, NaN or infinite text."""
    text = col_or_null(text)
    d = F.when(text.cast("string").rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def finite(d: str | Column) -> Column:
    """NaN and infinities become NULL, so means skip them."""
    d = col_or_null(d)
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def surrogate_key(*parts: str | Column) -> Column:
    """Lowercase hex MD5 of the non-null parts joined by '||' (NULL parts skipped)."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[col_or_null(p) for p in parts]))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp; the session time zone is UTC in every job."""
    return F.to_date(col_or_null(ts))


def mask_ipv4(ip: str | Column) -> Column:
    """Zero the last octet of dotted IPv4 text; anything else becomes NULL."""
    ip = col_or_null(ip)
    return F.when(ip.rlike(IPV4_PATTERN), F.regexp_replace(ip, IPV4_PATTERN, "$10"))


# Strict JSON: no single-quoted strings and no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _as_member(doc: Column) -> Column:
    """The text as the value of a one-member object; NULL unless it is also the
    one element of an array. Text after the first JSON value can close or extend
    one of the two wrappers, but never both."""
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    return F.when(alone, F.concat(F.lit('{"x":'), doc, F.lit("}")))


def json_array_text(doc: str | Column) -> Column:
    """Elements of a JSON array document as their own JSON text; NULL unless the
    whole text is exactly one strict JSON array."""
    doc = col_or_null(doc)
    return F.from_json(_as_member(doc), "x array<string>", STRICT_JSON).getField("x")


def json_elements(doc: str | Column) -> Column:
    """As ``json_array_text``, but strings keep their quotes and null stays ``null``.

    Elements that are objects need no second look. Only where a text may hold others is
    it parsed once more, which may change the spacing and order of their members.
    """
    doc = col_or_null(doc)
    plain = json_array_text(doc)
    exact = F.transform(F.try_parse_json(doc).cast("array<variant>"), lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    other = F.exists(plain, lambda e: e.isNull() | ~e.startswith("{")) | doc.rlike(r'"\s*[{\[]')
    return F.when(other, F.coalesce(exact, plain)).otherwise(plain)


def json_is_object(doc: str | Column) -> Column:
    """True when the whole text is exactly one strict JSON object."""
    doc = col_or_null(doc)
    parsed = F.from_json(_as_member(doc), "x string", STRICT_JSON).getField("x")
    return F.coalesce(F.ltrim(doc).startswith(F.lit("{")) & parsed.isNotNull(), F.lit(False))


def is_json(doc: str | Column) -> Column:
    """True when the whole text is exactly one strict JSON value of any kind."""
    doc = col_or_null(doc)
    member = _as_member(doc)
    parsed = F.from_json(member, "x string", STRICT_JSON).getField("x")
    null = F.regexp_replace(doc, r"\s", "") == F.lit("null")
    return F.coalesce((F.size(F.json_object_keys(member)) == 1) & (parsed.isNotNull() | null), F.lit(False))
