"""The batch jobs over text files: line ends, reruns, written text and lines set aside."""

from __future__ import annotations

import os

from tallyloom.plans import jobs, logs
from tallyloom.session import newest_run
from tallyloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows


def _text(spark, run):
    return [r.value for r in spark.read.text(f"{run}/text").orderBy("value").collect()]


def test_host_means_over_text_files(spark, tmp_path):
    # Made-up log lines; the second file ends its lines in CR LF.
    os.makedirs(tmp_path / "logs")
    (tmp_path / "logs" / "a.log").write_bytes(b"h1 x 10\nh1 x 5\nh2 x -\nh3 x 0\n\n")
    (tmp_path / "logs" / "b.log").write_bytes(b"h1 x 2\r\nh2 x many\r\nh2 x 7\r\n")
    done = jobs.host_mean_size_job(spark, str(tmp_path / "logs"), str(tmp_path / "out"), "text")
    assert {(r.host, r.sum_bytes, r.n, r.avg_bytes) for r in done.result.collect()} == {
        ("h1", 17, 3, 5.0),
        ("h2", 7, 1, 7.0),
        ("h3", 0, 1, 0.0),
    }
    assert done.rejected == 2
    assert _text(spark, jobs.newest_run(spark, str(tmp_path / "out"))) == ["h1\t5.0", "h2\t7.0", "h3\t0.0"]


def test_rerun_replaces_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert jobs.newest_run(spark, out) is None
    for text, expected in (("a b a", ["a\t2", "b\t1"]), ("c", ["c\t1"])):
        (tmp_path / "in.txt").write_text(text + "\n")
        done = jobs.word_count_job(spark, str(tmp_path / "in.txt"), out, "text")
        assert sorted(f"{r.word}\t{r.n}" for r in done.result.collect()) == expected
        assert _text(spark, jobs.newest_run(spark, out)) == expected


def test_host_history_is_counted_once_and_rejects_are_counted(spark, tmp_path):
    # Made-up log lines and stored sums; the first write of the batch was replaced by the second.
    lines = [(i, "a.log", i, t, None) for i, t in enumerate(["h1 x 10", "h2 x -", "h2 x many", ""])]
    stored = spark.sql(
        "SELECT * FROM VALUES (1L, 1L, 'h1', 99L, 9L, timestamp'2024-01-01'), (2L, 1L, 'h1', 5L, 1L, timestamp'2024-01-02')"
        " AS t(partial_id, batch_id, host, sum_bytes, n_requests, written_at)"
    )
    spark.createDataFrame(lines, SCHEMAS["access_log_lines"]).write.parquet(str(tmp_path / "access_log_lines.parquet"))
    stored.write.parquet(str(tmp_path / "host_size_partials.parquet"))
    for query, expected in (
        (logs.host_size_history_merge, [("h1", 15, 2, 7.0)]),
        (logs.host_mean_size_by_file, [("a.log", "h1", 10, 1, 10.0)]),
    ):
        out = str(tmp_path / query.__name__)
        for _ in range(2):
            assert_same_rows(query(spark, str(tmp_path), out).collect(), expected)
            run = newest_run(spark, out, "n_rejected")
            assert spark.read.parquet(f"{run}/n_rejected").first().n == 2
            assert {r.line for r in spark.read.parquet(f"{run}/rejected").collect()} == {"h2 x many", ""}
