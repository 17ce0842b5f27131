"""What each host does in order: its visits, and which endpoint it requests after which.

Both need the order of a host's requests, yet one host may send a large share of
them.  So no task ever takes all requests of a host.  Time is cut into slices, and
requests are put in order within a slice.  For visits, only *slice edges*, the
first and the last request of a host in a slice, are put in order per host.  Their
number depends on the time that a log covers, not on how much it holds.

Requests of a host are in the order of their instant, log file and byte offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.accesslog import request_instant_any_offset
from tallyloom.operators.cooccurrence import relative_frequencies
from tallyloom.operators.logs import parse_access_log

# A longer pause ends a visit.
PAUSE_SECONDS = 30 * 60
# Slices in which steps are found.  In longer ones fewer requests belong to two
# slices; in shorter ones a task takes less of a busy host.
STEP_SECONDS = 3 * 60 * 60


def timed_requests(lines: DataFrame) -> DataFrame:
    """``(host, request)`` of the lines that parse and have a real time; ``request`` sorts by place in time.

    ``lines`` has ``line``, ``log_file`` and ``byte_offset``, with re-delivered
    copies removed.  ``request`` holds ``at``, ``log_file``, ``byte_offset`` and
    ``endpoint``.
    """
    parsed = parse_access_log(lines, keep=["log_file", "byte_offset"], fields=("host", "time_text", "endpoint"))
    request = F.struct(request_instant_any_offset(F.col("time_text")).alias("at"), "log_file", "byte_offset", "endpoint")
    return parsed.where("is_parsed").select("host", request.alias("request")).where("request.at IS NOT NULL")


def _slice(seconds: int) -> Column:
    return F.floor(F.unix_seconds("request.at") / seconds).alias("slice")


def slice_edges(requests: DataFrame, seconds: int) -> DataFrame:
    """``(host, slice, first, last, n)``: a host's first and last request in each slice of time, and how many."""
    return requests.groupBy("host", _slice(seconds)).agg(
        F.min("request").alias("first"), F.max("request").alias("last"), F.count(F.lit(1)).alias("n")
    )


def _pause(earlier: Column, later: Column) -> Column:
    """The seconds between two requests."""
    return F.unix_seconds(later["at"]) - F.unix_seconds(earlier["at"])


def site_visits(requests: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: host, first and last instant, number of requests, entry and exit endpoint.

    A request more than ``pause`` seconds after its host's previous one starts a
    new visit.  Slices are as long as a pause, so a visit never ends inside one.
    """
    by_time = Window.partitionBy("host").orderBy("slice")
    edges = slice_edges(requests, pause)
    starts = F.coalesce(_pause(F.lag("last").over(by_time), F.col("first")) > pause, F.lit(True))
    visits = edges.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(by_time))
    joined = visits.groupBy("host", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    return joined.select(
        "host",
        F.col("first.at").alias("started_at"),
        F.col("last.at").alias("ended_at"),
        "n",
        F.col("first.endpoint").alias("entry_endpoint"),
        F.col("last.endpoint").alias("exit_endpoint"),
    )


def endpoint_steps(requests: DataFrame, pause: int = PAUSE_SECONDS, seconds: int = STEP_SECONDS) -> DataFrame:
    """``(endpoint, next_endpoint)`` for each request and its host's very next one, at most ``pause`` seconds later.

    A request is in its own slice of ``seconds``, and in earlier ones that end at
    most ``pause`` seconds before it.  So each slice holds every step that begins in it.
    """
    at = F.unix_seconds("request.at")
    slices = F.sequence(F.floor((at - pause) / seconds), F.floor(at / seconds))
    placed = requests.select("host", "request", F.explode(slices).alias("slice"))
    following = F.lead("request").over(Window.partitionBy("host", "slice").orderBy("request"))
    steps = placed.select("request", "slice", following.alias("next")).where(F.floor(at / seconds) == F.col("slice"))
    return steps.where(_pause(F.col("request"), F.col("next")) <= pause).select(
        F.col("request.endpoint").alias("endpoint"), F.col("next.endpoint").alias("next_endpoint")
    )


def endpoint_transitions(requests: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """``(endpoint, next_endpoint, n, total, freq)``: how often each endpoint follows another within ``pause`` seconds."""
    counts = endpoint_steps(requests, pause).groupBy("endpoint", "next_endpoint").agg(F.count(F.lit(1)).alias("n"))
    frequencies = relative_frequencies(counts.toDF("item", "neighbor", "n"))
    return frequencies.toDF("endpoint", "next_endpoint", "n", "total", "freq")
