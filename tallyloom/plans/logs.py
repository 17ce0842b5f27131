"""Access-log queries over the ``access_log_lines`` table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  Every row of the table counts, re-delivered copies included,
unless the query removes copies itself.  Only the columns a query needs are
read and parsed: the scan's ``ReadSchema`` holds those columns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.accesslog import LOG_FIELDS
from tallyloom.operators import logs as L
from tallyloom.operators import sketches as K
from tallyloom.operators import visits as V
from tallyloom.operators.partials import latest_writes
from tallyloom.session import new_run, new_work_dir
from tallyloom.sources.tables import read_table

LINES = "access_log_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def _records(spark: SparkSession, tables_dir: str, *fields: str, policy: str = "sentinel") -> DataFrame:
    return L.access_log_records(_lines(spark, tables_dir), policy=policy, fields=fields)


# ------------------------------------------------------------------ typed table


def typed_requests(lines: DataFrame) -> DataFrame:
    """Typed request table: ids, the nine fields and ``is_parsed``; unparsed lines as sentinels."""
    return L.access_log_records(lines, "sentinel", keep=["line_id", "log_file", "byte_offset"])


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed request table of every raw line and return it as written."""
    out = new_work_dir(spark, "access_log_ingest")
    typed_requests(_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: typed rows of parsing lines, and raw rows of the others."""
    parsed = L.parse_access_log(lines, keep=["line_id", "log_file", "byte_offset", "line"])
    good = parsed.where(F.col("is_parsed")).select("line_id", "log_file", "byte_offset", *LOG_FIELDS)
    bad = parsed.where(~F.col("is_parsed")).select("line_id", "log_file", "byte_offset", "line")
    return good, bad


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed requests and the quarantine of unparsed lines; return the parsed table."""
    out = new_work_dir(spark, "access_log_quarantine")
    good, bad = quarantine_split(_lines(spark, tables_dir))
    good.write.parquet(f"{out}/requests")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/requests")


# --------------------------------------------------------------- counts, tops


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status, unparsed lines under 0, the 100 largest."""
    return L.status_counts(_records(spark, tables_dir, "status"))


def frequent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with more than 21 requests, the 100 largest."""
    return L.frequent_values(_records(spark, tables_dir, "host"), "host")


def frequent_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints with more than 21 requests, the 100 largest."""
    return L.frequent_values(_records(spark, tables_dir, "endpoint"), "endpoint")


def top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested endpoints with their rank."""
    return L.top_values(_records(spark, tables_dir, "endpoint"), "endpoint")


def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with the most requests with their rank."""
    return L.top_values(_records(spark, tables_dir, "host"), "host")


def mean_content_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall truncated mean size, unparsed lines counted as size 0."""
    return L.mean_content_size(_records(spark, tables_dir, "bytes"))


def host_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (host, status)."""
    return L.host_status_counts(_records(spark, tables_dir, "host", "status"))


def endpoint_mean_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests, total and truncated mean size per endpoint."""
    return L.endpoint_mean_size(_records(spark, tables_dir, "endpoint", "bytes", policy="drop"))


def top_hosts_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with the largest total response size over parsed lines."""
    return L.top_hosts_by_bytes(_records(spark, tables_dir, "host", "bytes", policy="drop"))


def request_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per (method, protocol)."""
    return L.request_counts(_records(spark, tables_dir, "method", "protocol", policy="drop"), "method", "protocol")


def auth_user_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests and bytes per authenticated user other than ``-``."""
    return L.auth_user_request_counts(_records(spark, tables_dir, "auth_user", "bytes", policy="drop"))


def hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests and bytes per UTC hour of request time."""
    return L.hourly_request_counts(_records(spark, tables_dir, "time_text", "bytes", policy="drop"))


def unparsed_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, unparsed lines and dash-size lines per log file."""
    return L.line_quality_by_file(_lines(spark, tables_dir))


# ------------------------------------------------------------------ reports


def log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five summaries over every line, unparsed lines counted as sentinels."""
    return L.log_report(_records(spark, tables_dir, "status", "host", "endpoint", "bytes"))


def parsed_only_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five summaries over parsed lines only."""
    return L.log_report(_records(spark, tables_dir, "status", "host", "endpoint", "bytes", policy="drop"))


def first_deliveries(lines: DataFrame, keep: tuple[str, ...] = ("line", "ingested_at")) -> DataFrame:
    """One row per (log_file, byte_offset): the copy with the smallest ``line_id``, with its ``keep`` columns.

    One aggregation picks the minimum of ``line_id`` and ``keep``, in this order,
    per position; copies of one position are few, and partial aggregation folds
    them before the shuffle.
    """
    first = F.min(F.struct("line_id", *keep)).alias("f")
    picked = lines.groupBy("log_file", "byte_offset").agg(first)
    return picked.select("f.line_id", "log_file", "byte_offset", *[f"f.{c}" for c in keep])


def deduplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without re-delivered copies, the earliest delivery of each position kept."""
    return first_deliveries(_lines(spark, tables_dir))


def deduplicated_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five summaries after removing re-delivered copies, unparsed lines still counted."""
    unique = first_deliveries(_lines(spark, tables_dir))
    return L.log_report(L.access_log_records(unique, fields=("status", "host", "endpoint", "bytes")))


def endpoint_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which endpoint a host requests after which, at most 30 minutes later, with relative frequencies."""
    return V.endpoint_transitions(V.timed_requests(first_deliveries(_lines(spark, tables_dir), keep=("line",))))


# --------------------------------------------------------------- host sizes


def _set_aside(classified: DataFrame, folder: str, keep: tuple[str, ...] = ("line_id",)) -> None:
    """Write the lines whose size can't be read to ``<folder>/rejected``, and their number to ``<folder>/n_rejected``."""
    L.rejected_size_lines(classified, keep=keep).write.parquet(f"{folder}/rejected")
    rejected = classified.sparkSession.read.parquet(f"{folder}/rejected")
    rejected.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/n_rejected")


def host_size_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and numeric size per kept line; rejected lines written aside with id and text."""
    classified = L.classify_sizes(_lines(spark, tables_dir))
    _set_aside(classified, new_work_dir(spark, "host_size_records"))
    return L.host_size_records(classified)


def host_mean_size_by_file(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per (log_file, host) partial sums, counts and truncated means of numeric sizes.

    Rejected lines and their number are written below ``out``, by default a new work folder.
    """
    classified = L.classify_sizes(_lines(spark, tables_dir), keep=("line_id", "log_file"))
    _set_aside(classified, new_run(out or new_work_dir(spark, "host_mean_size_by_file")), keep=("line_id", "log_file"))
    return L.host_size_sums(L.host_size_records(classified, keep=("log_file",)), by=("log_file",))


def merge_host_size_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host totals and truncated mean from stored partials, latest write of each batch."""
    partials = latest_writes(read_table(spark, tables_dir, "host_size_partials"))
    return L.merge_host_size_sums(partials, n_col="n_requests")


def host_size_history_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stored per-batch host partials plus the sizes of the current lines, merged per host.

    The history is the latest write of every batch in ``host_size_partials``;
    the current lines are read by their first and last fields.  Current sizes
    are summed per host before they meet the history, so the union carries one
    row per host and task rather than one per line.

    Each run writes a folder below ``out`` (by default a new work folder) with
    the merged per-host ``table``, the lines whose size can't be read and their
    number; :func:`tallyloom.session.newest_run` finds the last run.  The
    history is never changed, so a rerun on the same input counts it once.
    """
    run = new_run(out or new_work_dir(spark, "host_size_history"))
    history = latest_writes(read_table(spark, tables_dir, "host_size_partials"))
    classified = L.classify_sizes(_lines(spark, tables_dir))
    _set_aside(classified, run)
    current = L.host_size_sums(L.host_size_records(classified))
    both = history.select("host", "sum_bytes", F.col("n_requests").alias("n")).unionByName(
        current.select("host", "sum_bytes", "n")
    )
    L.merge_host_size_sums(both).write.parquet(f"{run}/table")
    return spark.read.parquet(f"{run}/table")


# ------------------------------------------------------------ approximate


# Counter budget of the frequent-endpoint sketch (error about 3.5 / 100000 of all lines).
TOP_ENDPOINTS_TRACKED = 100_000


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_hosts)``: estimated number of distinct hosts over parsing lines (HyperLogLog++)."""
    hosts = _records(spark, tables_dir, "host", policy="drop")
    return K.distinct_estimate(hosts, "host", "n_hosts", rsd=0.01)


def approx_top_endpoints(spark: SparkSession, tables_dir: str, k: int = L.TOP_K) -> DataFrame:
    """``(endpoint, n_est)``: about the ``k`` most requested endpoints, unparsed lines as ``""``."""
    endpoints = _records(spark, tables_dir, "endpoint")
    return K.frequent_values(endpoints, "endpoint", k, TOP_ENDPOINTS_TRACKED)


# ------------------------------------------------------- reference SQL (DuckDB)
#
# Independent statements of what the queries above return, for DuckDB over the
# tables registered as views under their names.  They parse with one
# ``regexp_extract`` per group; Java's ASCII classes are spelled out because
# DuckDB's ``\s`` does not include vertical tab.

_NS = r"[^ \t\n\v\f\r]"
_WS = r"[ \t\n\v\f\r]"
ACCESS_LOG_PATTERN_SQL = (
    f"^({_NS}+) ({_NS}+) ({_NS}+) \\[([a-zA-Z0-9_:/]+{_WS}[+\\-][0-9]{{4}})\\] "
    f'"({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]{{3}}) ([0-9]+)'
)

# Every line with its parsed flag and sentinel-filled fields.
PARSED_LOG_LINES_SQL = f"""
WITH raw AS (
  SELECT line_id, log_file, byte_offset, line,
         coalesce(regexp_matches(line, '{ACCESS_LOG_PATTERN_SQL}'), false) AS matched,
         TRY_CAST(regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 9) AS BIGINT) AS size9
  FROM access_log_lines
), recs AS (
  SELECT line_id, log_file, byte_offset, line,
         matched AND size9 IS NOT NULL AS is_parsed,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 1) ELSE '' END AS host,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 2) ELSE '' END AS ident,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 3) ELSE '' END AS auth_user,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 4) ELSE '' END AS time_text,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 5) ELSE '' END AS method,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 6) ELSE '' END AS endpoint,
         CASE WHEN matched AND size9 IS NOT NULL THEN regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 7) ELSE '' END AS protocol,
         CASE WHEN matched AND size9 IS NOT NULL THEN CAST(regexp_extract(line, '{ACCESS_LOG_PATTERN_SQL}', 8) AS INTEGER) ELSE 0 END AS status,
         CASE WHEN matched AND size9 IS NOT NULL THEN size9 ELSE 0 END AS bytes
  FROM raw
)
"""

TYPED_REQUESTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT line_id, log_file, byte_offset, host, ident, auth_user, time_text, method, endpoint,
       protocol, status, bytes, is_parsed FROM recs
"""

PARSED_REQUESTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT line_id, log_file, byte_offset, host, ident, auth_user, time_text, method, endpoint,
       protocol, status, bytes FROM recs WHERE is_parsed
"""

STATUS_COUNTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT status, count(*) AS n FROM recs GROUP BY status ORDER BY n DESC, status LIMIT 100
"""

FREQUENT_HOSTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT host, count(*) AS n FROM recs GROUP BY host HAVING count(*) > 21 ORDER BY n DESC, host LIMIT 100
"""

FREQUENT_ENDPOINTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT endpoint, count(*) AS n FROM recs GROUP BY endpoint HAVING count(*) > 21
ORDER BY n DESC, endpoint LIMIT 100
"""

TOP_ENDPOINTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT endpoint, n, CAST(row_number() OVER (ORDER BY n DESC, endpoint) AS INTEGER) AS rank
FROM (SELECT endpoint, count(*) AS n FROM recs GROUP BY endpoint) ORDER BY n DESC, endpoint LIMIT 10
"""

TOP_HOSTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT host, n, CAST(row_number() OVER (ORDER BY n DESC, host) AS INTEGER) AS rank
FROM (SELECT host, count(*) AS n FROM recs GROUP BY host) ORDER BY n DESC, host LIMIT 10
"""

MEAN_CONTENT_SIZE_SQL = PARSED_LOG_LINES_SQL + """
SELECT CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n,
       CAST(sum(bytes) // nullif(count(*), 0) AS BIGINT) AS avg_bytes FROM recs
"""

HOST_STATUS_COUNTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT host, status, count(*) AS n FROM recs GROUP BY host, status
"""

ENDPOINT_MEAN_SIZE_SQL = PARSED_LOG_LINES_SQL + """
SELECT endpoint, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS sum_bytes,
       CAST(sum(bytes) // count(*) AS DOUBLE) AS avg_bytes
FROM recs WHERE is_parsed GROUP BY endpoint
"""

TOP_HOSTS_BY_BYTES_SQL = PARSED_LOG_LINES_SQL + """
SELECT host, sum_bytes, n, CAST(row_number() OVER (ORDER BY sum_bytes DESC, host) AS INTEGER) AS rank
FROM (SELECT host, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n FROM recs WHERE is_parsed GROUP BY host)
ORDER BY sum_bytes DESC, host LIMIT 10
"""

REQUEST_METHOD_COUNTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT method, protocol, count(*) AS n FROM recs WHERE is_parsed GROUP BY method, protocol
"""

AUTH_USER_REQUEST_COUNTS_SQL = PARSED_LOG_LINES_SQL + """
SELECT auth_user, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM recs WHERE is_parsed AND auth_user <> '-' GROUP BY auth_user
"""

UNPARSED_LINES_BY_FILE_SQL = PARSED_LOG_LINES_SQL + """
, fields AS (
  SELECT *, rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ' ') AS t FROM recs
)
SELECT log_file, count(*) AS n_lines, count(*) FILTER (WHERE NOT is_parsed) AS n_unparsed,
       count(*) FILTER (WHERE t <> '' AND string_split(t, ' ')[-1] = '-') AS n_dash_size
FROM fields GROUP BY log_file
"""

HOURLY_REQUEST_COUNTS_SQL = PARSED_LOG_LINES_SQL + r"""
, timed AS (
  SELECT bytes, try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AS instant
  FROM recs
  WHERE is_parsed
    AND regexp_matches(time_text, '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
)
SELECT make_timestamp(CAST(floor(epoch(instant) / 3600) AS BIGINT) * 3600 * 1000000) AS "hour",
       count(*) AS n, CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM timed WHERE instant IS NOT NULL GROUP BY 1
"""


def _report_sql(source: str, where: str, mean_requires_rows: bool) -> str:
    mean_filter = "HAVING count(*) > 0" if mean_requires_rows else ""
    return source + f"""
, r AS (SELECT * FROM recs {where})
SELECT * FROM (SELECT 'status' AS section, CAST(status AS VARCHAR) AS key, count(*) AS value
               FROM r GROUP BY status ORDER BY value DESC, key LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'frequent_host', host, count(*) AS value FROM r GROUP BY host
               HAVING count(*) > 21 ORDER BY value DESC, host LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'frequent_endpoint', endpoint, count(*) AS value FROM r GROUP BY endpoint
               HAVING count(*) > 21 ORDER BY value DESC, endpoint LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'top_endpoint', endpoint, count(*) AS value FROM r GROUP BY endpoint
               ORDER BY value DESC, endpoint LIMIT 10)
UNION ALL
SELECT 'mean_size', '', CAST(sum(bytes) // count(*) AS BIGINT) FROM r {mean_filter}
"""


LOG_REPORT_SQL = _report_sql(PARSED_LOG_LINES_SQL, "", True)
PARSED_ONLY_LOG_REPORT_SQL = _report_sql(PARSED_LOG_LINES_SQL, "WHERE is_parsed", True)

FIRST_DELIVERIES_SQL = """
SELECT line_id, log_file, byte_offset, line, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY log_file, byte_offset ORDER BY line_id) AS k
  FROM access_log_lines) WHERE k = 1
"""

DEDUPLICATED_LOG_REPORT_SQL = _report_sql(
    PARSED_LOG_LINES_SQL.replace("FROM access_log_lines", f"FROM ({FIRST_DELIVERIES_SQL})"), "", True
)

# Requests with the one before and the one after of the same host; seconds since 1970 as time.
ORDERED_REQUESTS_SQL = PARSED_LOG_LINES_SQL.replace("FROM access_log_lines", f"FROM ({FIRST_DELIVERIES_SQL})") + r"""
, timed AS (
  SELECT host, endpoint, log_file, byte_offset,
         epoch(try_strptime(time_text[1:20], '%d/%b/%Y:%H:%M:%S'))
           - CAST(time_text[22] || '1' AS INT) * (CAST(time_text[23:24] AS INT) * 3600 + CAST(time_text[25:26] AS INT) * 60) AS t
  FROM recs
  WHERE is_parsed
    AND regexp_matches(time_text, '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$')
), ordered AS (
  SELECT *, t - lag(t) OVER w AS pause, lead(t) OVER w - t AS next_pause, lead(endpoint) OVER w AS next_endpoint
  FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY t, log_file, byte_offset)
)
"""

SITE_VISITS_SQL = ORDERED_REQUESTS_SQL + """
, visits AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY host ORDER BY t, log_file, byte_offset) AS visit
  FROM ordered
)
SELECT host, make_timestamp(CAST(min(t) AS BIGINT) * 1000000) AS started_at, make_timestamp(CAST(max(t) AS BIGINT) * 1000000) AS ended_at,
       count(*) AS n, first(endpoint ORDER BY t, log_file, byte_offset) AS entry_endpoint,
       last(endpoint ORDER BY t, log_file, byte_offset) AS exit_endpoint
FROM visits GROUP BY host, visit
"""

ENDPOINT_TRANSITIONS_SQL = ORDERED_REQUESTS_SQL + """
, counts AS (
  SELECT endpoint, next_endpoint, count(*) AS n FROM ordered WHERE next_pause <= 1800 GROUP BY ALL
)
SELECT endpoint, next_endpoint, n, CAST(sum(n) OVER (PARTITION BY endpoint) AS BIGINT) AS total, n / sum(n) OVER (PARTITION BY endpoint) AS freq
FROM counts
"""

# Per line: host (first field), last field and its integer value, by the
# single-space split with one trailing CR removed and trailing empties dropped.
SIZE_FIELDS_SQL = r"""
WITH s AS (
  SELECT line_id, log_file, line,
         rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END, ' ') AS t
  FROM access_log_lines
), f AS (
  SELECT line_id, log_file, line, t,
         string_split(t, ' ')[1] AS host, string_split(t, ' ')[-1] AS last
  FROM s
), k AS (
  SELECT *, CASE WHEN line IS NULL OR t = '' THEN NULL
                 WHEN regexp_matches(last, '^[+-]?[0-9]+$') THEN TRY_CAST(last AS BIGINT) END AS bytes,
         CASE WHEN line IS NULL OR t = '' THEN 'rejected'
              WHEN last = '-' THEN 'dash'
              WHEN regexp_matches(last, '^[+-]?[0-9]+$') AND TRY_CAST(last AS BIGINT) IS NOT NULL THEN 'size'
              ELSE 'rejected' END AS kind
  FROM f
)
"""

HOST_SIZE_HISTORY_MERGE_SQL = SIZE_FIELDS_SQL + """,
latest AS (
  SELECT p.host, p.sum_bytes, p.n_requests AS n FROM host_size_partials p
  JOIN (SELECT batch_id, max(written_at) AS w FROM host_size_partials GROUP BY batch_id) m
    ON p.batch_id = m.batch_id AND p.written_at = m.w
), u AS (
  SELECT host, sum_bytes, n FROM latest
  UNION ALL
  SELECT host, bytes AS sum_bytes, 1 AS n FROM k WHERE kind = 'size'
)
SELECT host, CAST(sum(sum_bytes) AS BIGINT) AS sum_bytes, CAST(sum(n) AS BIGINT) AS n,
       CAST(sum(sum_bytes) // sum(n) AS DOUBLE) AS avg_bytes
FROM u GROUP BY host
"""

HOST_SIZE_RECORDS_SQL = SIZE_FIELDS_SQL + """
SELECT line_id, host, bytes FROM k WHERE kind = 'size'
"""

HOST_MEAN_SIZE_SQL = SIZE_FIELDS_SQL + """
SELECT host, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n,
       CAST(sum(bytes) // count(*) AS DOUBLE) AS avg_bytes
FROM k WHERE kind = 'size' GROUP BY host
"""

HOST_MEAN_SIZE_BY_FILE_SQL = SIZE_FIELDS_SQL + """
SELECT log_file, host, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n,
       CAST(sum(bytes) // count(*) AS DOUBLE) AS avg_bytes
FROM k WHERE kind = 'size' GROUP BY log_file, host
"""

MERGED_HOST_SIZE_PARTIALS_SQL = """
WITH latest AS (
  SELECT p.* FROM host_size_partials p
  JOIN (SELECT batch_id, max(written_at) AS w FROM host_size_partials GROUP BY batch_id) m
    ON p.batch_id = m.batch_id AND p.written_at = m.w
)
SELECT host, CAST(sum(sum_bytes) AS BIGINT) AS sum_bytes, CAST(sum(n_requests) AS BIGINT) AS n,
       CAST(sum(sum_bytes) // sum(n_requests) AS DOUBLE) AS avg_bytes
FROM latest GROUP BY host
"""
