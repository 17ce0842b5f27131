"""Visits and endpoint steps of made-up requests, against a plain version that walks through each host."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tallyloom.functions.accesslog import request_instant_any_offset
from tallyloom.operators.visits import endpoint_steps, endpoint_transitions, site_visits
from tests.support import assert_same_rows

SCHEMA = "host string, request struct<at: timestamp, log_file: string, byte_offset: long, endpoint: string>"


def _requests() -> list[tuple]:
    """One host sends most requests, many of them at the same instant; pauses of exactly 30 minutes occur."""
    rng, start, rows = random.Random(5), 1_700_000_000, []
    for i in range(3000):
        host = "busy" if i % 4 else f"h{rng.randrange(40)}"
        at = start + rng.choice([0, 1800, 1801, 3600, 5400, rng.randrange(90_000)])
        rows.append((host, (dt.datetime.fromtimestamp(at, dt.timezone.utc), f"log{rng.randrange(3)}", i, rng.choice("abcde"))))
    return rows


@pytest.fixture(scope="module")
def by_host():
    hosts = defaultdict(list)
    for host, request in sorted(_requests()):
        hosts[host].append(request)
    return hosts


def test_visits_end_after_a_pause(spark, by_host):
    expected = []
    for host, requests in by_host.items():
        visits = []
        for r in requests:
            if not visits or (r[0] - visits[-1][-1][0]).total_seconds() > 1800:
                visits.append([])
            visits[-1].append(r)
        expected += [(host, v[0][0], v[-1][0], len(v), v[0][3], v[-1][3]) for v in visits]
    found = site_visits(spark.createDataFrame(_requests(), SCHEMA)).selectExpr(
        "host", "unix_seconds(started_at) a", "unix_seconds(ended_at) b", "n", "entry_endpoint", "exit_endpoint"
    )
    assert_same_rows(found.collect(), [(h, int(a.timestamp()), int(b.timestamp()), *rest) for h, a, b, *rest in expected])


def test_steps_lead_to_the_very_next_request(spark, by_host):
    steps = Counter()
    for requests in by_host.values():
        steps.update((a[3], b[3]) for a, b in zip(requests, requests[1:]) if (b[0] - a[0]).total_seconds() <= 1800)
    totals = Counter()
    for (a, _), n in steps.items():
        totals[a] += n
    found = endpoint_transitions(spark.createDataFrame(_requests(), SCHEMA))
    assert_same_rows(found.collect(), [(a, b, n, totals[a], n / totals[a]) for (a, b), n in steps.items()])


def test_steps_do_not_depend_on_the_slices(spark, by_host):
    steps = [(a[3], b[3]) for r in by_host.values() for a, b in zip(r, r[1:]) if (b[0] - a[0]).total_seconds() <= 1800]
    for seconds in (700, 1800, 10**6):
        assert_same_rows(endpoint_steps(spark.createDataFrame(_requests(), SCHEMA), seconds=seconds).collect(), steps)


def test_steps_shuffle_requests_once(spark):
    steps = endpoint_steps(spark.createDataFrame(_requests(), SCHEMA))
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_no_requests(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert site_visits(nothing).count() == endpoint_transitions(nothing).count() == 0


def test_offsets_of_any_four_digits(spark):
    times = ["01/Jan/2024:00:00:00 +0000", "01/Jan/2024:00:00:00 +9999", "01/Jan/2024:00:00:00 -0130", "31/Feb/2024:00:00:00 +0000", "01/jan/2024:00:00:00 +0000"]
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    found = [r.s for r in rows.select(request_instant_any_offset(rows.t).cast("long").alias("s")).collect()]
    midnight = 1_704_067_200
    assert found == [midnight, midnight - 99 * 3600 - 99 * 60, midnight + 5400, None, None]
