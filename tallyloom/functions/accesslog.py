"""Column expressions that read Common Log Format lines.

A line parses when this pattern matches at its start (Java regex classes, which
are ASCII for ``\\S``, ``\\w``, ``\\d`` and ``\\s``); anything after the size is
ignored.  The nine groups are host, ident, auth_user, time_text, method,
endpoint, protocol, status and size.  A size of 2^63 or more does not parse.

The pattern is evaluated once per line: ``regexp_replace`` rewrites a matching
line into its groups joined by single spaces (no group but the time can hold a
space, and the time's one whitespace character is moved to the front), and one
``split`` then yields every field.  A line that does not match comes back
unchanged, which is how the parsed flag is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log line pattern; only the start of the line has to match.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)

# Names of the nine fields, in group order.
TEXT_FIELDS = ("host", "ident", "auth_user", "time_text", "method", "endpoint", "protocol")
LOG_FIELDS = TEXT_FIELDS + ("status", "bytes")

# The same pattern with the time group cut around its one whitespace character,
# so that the rewrite below can keep every other field free of whitespace.
_TIME_GROUP = r"([\w:/]+\s[+\-]\d{4})"
_TIME_GROUP_CUT = r"([\w:/]+)(\s)([+\-]\d{4})"
_CUT_PATTERN = ACCESS_LOG_PATTERN.replace(_TIME_GROUP, _TIME_GROUP_CUT)
# Match the whole line (DOTALL) so that nothing after the size survives.
_REWRITE_PATTERN = "(?s)" + _CUT_PATTERN + ".*"
# Groups after the cut: 1 host, 2 ident, 3 user, 4 time, 5 whitespace, 6 offset,
# 7 method, 8 endpoint, 9 protocol, 10 status, 11 size.
_REWRITE_TO = "$5$1 $2 $3 $4 $6 $7 $8 $9 $10 $11"


def rewrite(line: Column) -> Column:
    """The line rewritten to ``<ws>host ident user time offset method endpoint protocol status size``."""
    return F.regexp_replace(line, F.lit(_REWRITE_PATTERN), F.lit(_REWRITE_TO))


def fields_from_rewritten(rewritten: Column, line: Column) -> dict[str, Column]:
    matched = F.coalesce(rewritten != line, F.lit(False))
    parts = F.split(rewritten.substr(F.lit(2), F.lit(1 << 30)), " ", -1)

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i))

    size = part(9).try_cast("bigint")
    is_parsed = matched & size.isNotNull()
    whitespace = rewritten.substr(F.lit(1), F.lit(1))

    def keep(c: Column) -> Column:
        return F.when(is_parsed, c)

    return {
        "host": keep(part(0)),
        "ident": keep(part(1)),
        "auth_user": keep(part(2)),
        "time_text": keep(F.concat(part(3), whitespace, part(4))),
        "method": keep(part(5)),
        "endpoint": keep(part(6)),
        "protocol": keep(part(7)),
        "status": keep(part(8).cast("int")),
        "bytes": keep(size),
        "is_parsed": is_parsed,
    }


def size_fields(line: Column) -> dict[str, Column]:
    """First and last single-space-separated fields of a line, as the per-host mean reads them.

    One trailing CR is removed and trailing empty fields are dropped.  ``kind``
    is ``"size"`` for a usable size, ``"dash"`` for a last field of exactly
    ``-`` (skipped), and ``"rejected"`` for a line with no fields or whose last
    field is not an optionally signed ASCII decimal integer within 64 bits.
    """
    from tallyloom.functions.text import strip_one_cr

    s = strip_one_cr(line)
    t = F.rtrim(s)
    host = F.substring_index(t, " ", 1)
    last = F.substring_index(t, " ", -1)
    numeric = last.rlike(r"^[+-]?[0-9]+\z")
    value = F.when(numeric, last.try_cast("bigint"))
    kind = (
        F.when(line.isNull() | (t == F.lit("")), F.lit("rejected"))
        .when(last == F.lit("-"), F.lit("dash"))
        .when(value.isNotNull(), F.lit("size"))
        .otherwise(F.lit("rejected"))
    )
    return {"host": host, "last_field": last, "bytes": value, "kind": kind}


# English month abbreviations in exact case, as the log time writes them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_TIME_TEXT_FORM = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def request_instant(time_text: Column) -> Column:
    """UTC instant of a ``dd/Mon/yyyy:HH:mm:ss +hhmm`` log time, or null.

    Other forms and times that are not real calendar times give null.
    """
    return F.when(
        time_text.rlike(_TIME_TEXT_FORM),
        F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )


def request_instant_any_offset(time_text: Column) -> Column:
    """Like :func:`request_instant`, with any four digits as the offset: local time minus hours and minutes."""
    local = F.unix_seconds(request_instant(F.concat(F.substring(time_text, 1, 20), F.lit(" +0000"))))
    offset = F.substring(time_text, 23, 2).try_cast("int") * 3600 + F.substring(time_text, 25, 2).try_cast("int") * 60
    instant = F.timestamp_seconds(F.when(F.substring(time_text, 22, 1) == "-", local + offset).otherwise(local - offset))
    return F.when(time_text.rlike(_TIME_TEXT_FORM), instant)


def truncate_to_hour(instant: Column) -> Column:
    """The instant truncated to its UTC hour, independent of the session time zone."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
