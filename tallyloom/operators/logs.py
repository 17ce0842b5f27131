"""Access-log operators: typed records, per-key counts, sizes and the five-part report.

Two readers of a raw line exist on purpose and are kept apart:

* :func:`parse_access_log` applies the Common Log Format pattern.  A line that
  does not parse is kept; :func:`handle_malformed` turns it into the sentinel
  record (empty text fields, status 0, size 0) or drops it.
* :func:`host_size_records` reads only the first and last space-separated
  fields, as the per-host mean does.  A last field of ``-`` is skipped, and a
  line whose last field is not an integer is set aside as rejected.

All aggregations here are hash aggregations with map-side partial
aggregation, so a host or endpoint that holds a large share of all lines is
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.accesslog import (
    LOG_FIELDS,
    TEXT_FIELDS,
    fields_from_rewritten,
    request_instant,
    rewrite,
    size_fields,
    truncate_to_hour,
)
from tallyloom.operators.results import limit_groups, top_k

# Threshold and caps of the standard report: more than 21 requests, at most 100
# rows per capped section, ten top endpoints.
FREQUENT_MORE_THAN = 21
GROUP_LIMIT = 100
TOP_K = 10


def parse_access_log(
    df: DataFrame, line_col: str = "line", keep: Sequence[str] = (), fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """``keep`` columns, the requested log ``fields`` and ``is_parsed``.

    Fields of an unparsed line are null.  The pattern runs once per line: the
    rewritten line comes out of a one-element generator, which filters on the
    parsed fields (``is_parsed``, a time, a status) cannot be pushed below, so
    the optimizer never copies the pattern into those filters.
    """
    line = F.col(line_col)
    staged = df.select(*keep, F.inline(F.array(F.struct(line.alias("_line"), rewrite(line).alias("_rw")))))
    exprs = fields_from_rewritten(F.col("_rw"), F.col("_line"))
    return staged.select(*keep, *[exprs[f].alias(f) for f in fields], exprs["is_parsed"].alias("is_parsed"))


def handle_malformed(logs: DataFrame, policy: str = "sentinel") -> DataFrame:
    """Apply a policy to unparsed lines: ``sentinel`` (keep as empty/zero), ``drop`` or ``null``."""
    if policy == "drop":
        return logs.where(F.col("is_parsed"))
    if policy == "null":
        return logs
    if policy != "sentinel":
        raise ValueError(f"unknown policy {policy!r}")
    defaults = {f: F.lit("") for f in TEXT_FIELDS}
    defaults["status"] = F.lit(0).cast("int")
    defaults["bytes"] = F.lit(0).cast("bigint")
    cols = [
        F.when(F.col("is_parsed"), F.col(c)).otherwise(defaults[c]).alias(c) if c in defaults else F.col(c)
        for c in logs.columns
    ]
    return logs.select(*cols)


def access_log_records(
    lines: DataFrame,
    policy: str = "sentinel",
    keep: Sequence[str] = (),
    fields: Sequence[str] = LOG_FIELDS,
    line_col: str = "line",
) -> DataFrame:
    """Parsed log records of raw lines with the malformed-line policy applied."""
    return handle_malformed(parse_access_log(lines, line_col, keep, fields), policy)


def request_counts(logs: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., n)``: lines per key value."""
    return logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def status_counts(logs: DataFrame, limit: int | None = GROUP_LIMIT) -> DataFrame:
    """``(status, n)``: lines per status, at most ``limit`` rows, highest n first."""
    return limit_groups(request_counts(logs, "status"), "status", "n", limit)


def frequent_values(
    logs: DataFrame, key: str, more_than: int = FREQUENT_MORE_THAN, limit: int | None = GROUP_LIMIT
) -> DataFrame:
    """``(key, n)``: values with strictly more than ``more_than`` lines, the ``limit`` largest."""
    counts = request_counts(logs, key).where(F.col("n") > more_than)
    return limit_groups(counts, key, "n", limit)


def top_values(logs: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """``(key, n, rank)``: the ``k`` values with most lines."""
    return top_k(request_counts(logs, key), key, "n", k)


def truncated_div(sum_col: str, n_col: str) -> Column:
    """Integer quotient ``sum div n`` (truncated toward zero), null when ``n`` is 0 or null."""
    quotient = F.expr(f"`{sum_col}` div `{n_col}`")
    return F.when(F.col(n_col) > 0, quotient).otherwise(F.lit(None).cast("bigint"))


def mean_content_size(logs: DataFrame) -> DataFrame:
    """``(sum_bytes, n, avg_bytes)`` over all rows; with no rows the sum and mean are null."""
    agg = logs.agg(F.sum("bytes").alias("sum_bytes"), F.count(F.lit(1)).alias("n"))
    return agg.select("sum_bytes", "n", truncated_div("sum_bytes", "n").alias("avg_bytes"))


def report_counts(logs: DataFrame) -> DataFrame:
    """Counts behind the report in one aggregation: per status, host, endpoint and overall.

    ``part`` is ``status``, ``host``, ``endpoint`` or ``all``; ``key`` the
    value as text; ``n`` lines; ``sum_bytes`` their total size.  Grouping
    sets read the input once and shuffle only partial aggregates.
    """
    grouped = logs.groupingSets(
        [["status"], ["host"], ["endpoint"], []], "status", "host", "endpoint"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("sum_bytes"),
        F.grouping_id().alias("gid"),
    )
    part = (
        F.when(F.col("gid") == 3, F.lit("status"))
        .when(F.col("gid") == 5, F.lit("host"))
        .when(F.col("gid") == 6, F.lit("endpoint"))
        .otherwise(F.lit("all"))
    )
    key = (
        F.when(F.col("gid") == 3, F.col("status").cast("string"))
        .when(F.col("gid") == 5, F.col("host"))
        .when(F.col("gid") == 6, F.col("endpoint"))
        .otherwise(F.lit(""))
    )
    return grouped.select(part.alias("part"), key.alias("key"), "n", "sum_bytes")


def report_from_counts(
    counts: DataFrame,
    more_than: int = FREQUENT_MORE_THAN,
    limit: int = GROUP_LIMIT,
    k: int = TOP_K,
) -> DataFrame:
    """``(section, key, value)`` rows of the five summaries from :func:`report_counts` rows.

    Sections: ``status`` (at most ``limit`` codes), ``frequent_host`` and
    ``frequent_endpoint`` (more than ``more_than`` lines, the ``limit``
    largest), ``top_endpoint`` (``k`` largest) and ``mean_size`` (total size
    divided by line count, truncated; absent with no lines).  Caps keep the
    highest counts; ties break by key bytes.
    """

    # One ranking serves every section, so the counts are made once.  The
    # filter on it lets Spark keep only the best of each task before the shuffle.
    best = Window.partitionBy("part").orderBy(F.col("n").desc(), F.col("key"))
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= max(limit, k))
    part, n, rank = F.col("part"), F.col("n"), F.col("rank")

    def entry(section: str, belongs: Column, value: Column = n) -> Column:
        return F.when(belongs, F.struct(F.lit(section).alias("section"), F.col("key").alias("key"), value.alias("value")))

    frequent = (n > more_than) & (rank <= limit)
    entries = F.array(
        entry("status", (part == "status") & (rank <= limit)),
        entry("frequent_host", (part == "host") & frequent),
        entry("frequent_endpoint", (part == "endpoint") & frequent),
        entry("top_endpoint", (part == "endpoint") & (rank <= k)),
        entry("mean_size", (part == "all") & (n > 0), truncated_div("sum_bytes", "n")),
    )
    return ranked.select(F.inline(F.array_compact(entries)))


def log_report(logs: DataFrame, **caps: int) -> DataFrame:
    """The five access-log summaries of parsed records as ``(section, key, value)`` rows."""
    return report_from_counts(report_counts(logs), **caps)


def host_status_counts(logs: DataFrame) -> DataFrame:
    """``(host, status, n)`` per pair that occurs."""
    return request_counts(logs, "host", "status")


def size_totals(logs: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., n, sum_bytes)``: lines and total size per key."""
    return logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("sum_bytes"))


def endpoint_mean_size(parsed: DataFrame) -> DataFrame:
    """``(endpoint, n, sum_bytes, avg_bytes)`` over parsed lines; the mean as a double."""
    t = size_totals(parsed, "endpoint")
    return t.select("endpoint", "n", "sum_bytes", truncated_div("sum_bytes", "n").cast("double").alias("avg_bytes"))


def top_hosts_by_bytes(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(host, sum_bytes, n, rank)``: the ``k`` hosts with the largest total size."""
    t = size_totals(parsed, "host")
    return top_k(t, "host", "sum_bytes", k).select("host", "sum_bytes", "n", "rank")


def auth_user_request_counts(parsed: DataFrame) -> DataFrame:
    """``(auth_user, n, sum_bytes)`` over parsed lines whose user is not ``-``."""
    return size_totals(parsed.where(F.col("auth_user") != "-"), "auth_user")


def hourly_request_counts(parsed: DataFrame) -> DataFrame:
    """``(hour, n, sum_bytes)`` per UTC hour of the request time; unreadable times left out."""
    instant = request_instant(F.col("time_text"))
    timed = parsed.select(truncate_to_hour(instant).alias("hour"), "bytes").where(F.col("hour").isNotNull())
    return size_totals(timed, "hour")


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """``(log_file, n_lines, n_unparsed, n_dash_size)`` per log file."""
    parsed = parse_access_log(lines, keep=["log_file", "line"], fields=())
    kind = size_fields(F.col("line"))["kind"]
    flagged = parsed.select("log_file", "is_parsed", (kind == F.lit("dash")).alias("is_dash"))
    return flagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("is_parsed"), F.lit(1))).alias("n_unparsed"),
        F.count(F.when(F.col("is_dash"), F.lit(1))).alias("n_dash_size"),
    )


# ---------------------------------------------------------------- host sizes


def classify_sizes(lines: DataFrame, keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """``keep`` columns, ``host``, ``bytes``, ``kind`` and the raw ``line`` for each line."""
    f = size_fields(F.col(line_col))
    return lines.select(
        *keep,
        f["host"].alias("host"),
        f["bytes"].alias("bytes"),
        f["kind"].alias("kind"),
        F.col(line_col).alias("line"),
    )


def host_size_records(classified: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``(keep..., host, bytes)`` of lines with a usable size."""
    return classified.where(F.col("kind") == "size").select(*keep, "host", "bytes")


def rejected_size_lines(classified: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``(keep..., line)`` of lines set aside because their size cannot be read."""
    return classified.where(F.col("kind") == "rejected").select(*keep, "line")


def host_size_sums(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., host, sum_bytes, n, avg_bytes)``: truncated mean size per host as a double."""
    t = records.groupBy(*by, "host").agg(F.sum("bytes").alias("sum_bytes"), F.count(F.lit(1)).alias("n"))
    return t.select(*by, "host", "sum_bytes", "n", truncated_div("sum_bytes", "n").cast("double").alias("avg_bytes"))


def merge_host_size_sums(partials: DataFrame, n_col: str = "n") -> DataFrame:
    """``(host, sum_bytes, n, avg_bytes)`` from stored partial sums and counts, divided once."""
    t = partials.groupBy("host").agg(
        F.sum("sum_bytes").alias("sum_bytes"), F.sum(n_col).cast("bigint").alias("n")
    )
    return t.select("host", "sum_bytes", "n", truncated_div("sum_bytes", "n").cast("double").alias("avg_bytes"))
