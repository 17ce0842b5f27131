"""Batch jobs with file entry points: read an input path, write results to a folder.

Every run of a job writes to a new folder below the target, so a rerun replaces
the result without deleting anything; :func:`newest_run` finds the folder of
the last run.  There the typed result is a Parquet table (``table``) and the
human-readable ``key<TAB>value`` lines are text in key order (``text``), which
visits, basket rules and the search index do without.  Jobs return the typed table as read back, so the result is computed once.  Jobs that
set lines aside write them to ``rejected`` and report how many.

Input is a Parquet table of raw lines by default (``line`` column, plus the
table's ids); ``input_format="text"`` reads plain text files instead, with the
file path standing in for the source file name.

Run from a shell::

    python -m tallyloom.plans.jobs word_count INPUT OUTPUT
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import session
from tallyloom.operators import baskets as B
from tallyloom.operators import cooccurrence as C
from tallyloom.operators import logs as L
from tallyloom.operators import results as R
from tallyloom.operators import visits as V
from tallyloom.operators import words as W
from tallyloom.plans.logs import first_deliveries
from tallyloom.session import new_run, new_work_dir
from tallyloom.sources.tables import SCHEMAS, table_path
from tallyloom.sources.textfiles import read_lines, write_key_values


@dataclass
class JobOutput:
    """What a job wrote: its typed result, output folders and the count of set-aside lines."""

    result: DataFrame
    paths: dict[str, str] = field(default_factory=dict)
    rejected: int | None = None


def read_input(spark: SparkSession, path: str, input_format: str = "parquet", schema: str | None = None) -> DataFrame:
    """Raw lines of a job: a Parquet table, or text files with ``line_id``-less rows."""
    if input_format == "parquet":
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    if input_format == "text":
        file = F.col("_metadata.file_path")
        return read_lines(spark, path).select("line", file.alias("source_file"), file.alias("log_file"))
    raise ValueError(f"unknown input format {input_format!r}")


def newest_run(spark: SparkSession, out: str, last: str = "text") -> str | None:
    """The folder of the last run below ``out`` that wrote its text, or ``last="table"`` for jobs without text."""
    return session.newest_run(spark, out, last)


def _save(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    result.write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def word_count_job(spark: SparkSession, input_path: str, out: str, input_format: str = "parquet") -> JobOutput:
    """Count every token of the input lines; write ``word<TAB>n`` lines sorted by word bytes."""
    out = new_run(out)
    lines = read_input(spark, input_path, input_format, SCHEMAS["text_lines"] if input_format == "parquet" else None)
    table = _save(spark, W.word_count(lines), out)
    write_key_values(table, f"{out}/text", "word", "n")
    return JobOutput(table, {"table": f"{out}/table", "text": f"{out}/text"})


def combined_word_count_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Count tokens per source file, keep those partials, then merge them into totals.

    The partial table (``<out>/partials``) is the input of the merge; merging
    reads it back, so the totals equal a direct count however files are split.
    """
    out = new_run(out)
    lines = read_input(spark, input_path, input_format, SCHEMAS["text_lines"] if input_format == "parquet" else None)
    W.word_count(lines, by=["source_file"]).write.parquet(f"{out}/partials")
    partials = spark.read.parquet(f"{out}/partials")
    table = _save(spark, W.merge_word_counts(partials), out)
    write_key_values(table, f"{out}/text", "word", "n")
    return JobOutput(table, {"partials": f"{out}/partials", "table": f"{out}/table", "text": f"{out}/text"})


def _classified_sizes(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    schema = SCHEMAS["access_log_lines"] if input_format == "parquet" else None
    lines = read_input(spark, input_path, input_format, schema)
    keep = ["line_id", "log_file"] if input_format == "parquet" else ["log_file"]
    return L.classify_sizes(lines, keep=keep)


def _set_aside(spark: SparkSession, classified: DataFrame, out: str) -> int:
    keep = [c for c in ("line_id", "log_file") if c in classified.columns]
    L.rejected_size_lines(classified, keep=keep).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected").count()


def host_mean_size_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Truncated mean size per host from each line's first and last fields.

    Lines ending in ``-`` are skipped; lines whose size cannot be read are
    written to ``<out>/rejected`` and counted instead of stopping the job.
    """
    out = new_run(out)
    classified = _classified_sizes(spark, input_path, input_format)
    rejected = _set_aside(spark, classified, out)
    table = _save(spark, L.host_size_sums(L.host_size_records(classified, keep=())), out)
    write_key_values(table, f"{out}/text", "host", "avg_bytes")
    return JobOutput(table, {"table": f"{out}/table", "text": f"{out}/text", "rejected": f"{out}/rejected"}, rejected)


def combined_host_mean_size_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Per-host mean size from per-file partial sums and counts, merged and divided once."""
    out = new_run(out)
    classified = _classified_sizes(spark, input_path, input_format)
    rejected = _set_aside(spark, classified, out)
    records = L.host_size_records(classified, keep=("log_file",))
    L.host_size_sums(records, by=("log_file",)).write.parquet(f"{out}/partials")
    partials = spark.read.parquet(f"{out}/partials")
    table = _save(spark, L.merge_host_size_sums(partials), out)
    write_key_values(table, f"{out}/text", "host", "avg_bytes")
    paths = {"partials": f"{out}/partials", "table": f"{out}/table", "text": f"{out}/text", "rejected": f"{out}/rejected"}
    return JobOutput(table, paths, rejected)


def _basket_sequences(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    schema = SCHEMAS["item_seq_lines"] if input_format == "parquet" else None
    lines = read_input(spark, input_path, input_format, schema)
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    return C.item_sequences(lines)


def pair_frequency_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Relative frequencies as ``item,*`` total rows and ``item,neighbor`` fraction rows.

    Written lines are ``key<TAB>value`` ordered by item, its total row, then neighbor.
    """
    out = new_run(out)
    seqs = _basket_sequences(spark, input_path, input_format)
    rel = C.sequence_frequencies(seqs)
    table = _save(spark, R.pair_listing(rel), out)
    write_key_values(table, f"{out}/text", "key", "value", order_by=R.listing_order())
    return JobOutput(table, {"table": f"{out}/table", "text": f"{out}/text"})


def stripe_frequency_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Per item one spaced stripe of ``(neighbor n/total)`` entries, built by adding occurrence stripes."""
    out = new_run(out)
    seqs = _basket_sequences(spark, input_path, input_format)
    counts = C.merge_stripes(C.occurrence_stripes(seqs))
    table = _save(spark, R.stripe_listing(C.distributions(counts), "spaced"), out)
    write_key_values(table, f"{out}/text", "item", "value")
    return JobOutput(table, {"table": f"{out}/table", "text": f"{out}/text"})


def hybrid_frequency_job(
    spark: SparkSession, input_path: str, out: str, input_format: str = "parquet"
) -> JobOutput:
    """Per item one compact stripe, folded from pair counts."""
    out = new_run(out)
    seqs = _basket_sequences(spark, input_path, input_format)
    counts = C.pair_counts(C.neighbor_events(seqs))
    table = _save(spark, R.stripe_listing(C.distributions(counts), "compact"), out)
    write_key_values(table, f"{out}/text", "item", "value")
    return JobOutput(table, {"table": f"{out}/table", "text": f"{out}/text"})


def log_analytics_job(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """The five access-log summaries of a raw log, returned together as one table."""
    schema = SCHEMAS["access_log_lines"] if input_format == "parquet" else None
    lines = read_input(spark, input_path, input_format, schema)
    return L.log_report(L.access_log_records(lines, fields=("status", "host", "endpoint", "bytes")))


def site_visits_job(spark: SparkSession, input_path: str, out: str, input_format: str = "parquet") -> JobOutput:
    """The visits of each host, where a pause of more than 30 minutes starts a new one.

    Re-delivered copies of a line count once.  Lines of text files with equal
    times are in the order in which Spark reads them.
    """
    out = new_run(out)
    if input_format == "parquet":
        lines = first_deliveries(read_input(spark, input_path, input_format, SCHEMAS["access_log_lines"]))
    else:
        lines = read_input(spark, input_path, input_format).withColumn("byte_offset", F.monotonically_increasing_id())
    table = _save(spark, V.site_visits(V.timed_requests(lines)), out)
    return JobOutput(table, {"table": f"{out}/table"})


def basket_rules_job(spark: SparkSession, input_path: str, out: str, input_format: str = "parquet") -> JobOutput:
    """Items that at least 1% of all baskets hold together (``<out>/sets``), and the rules that follow from them."""
    out = new_run(out)
    baskets = _basket_sequences(spark, input_path, input_format)
    n_baskets = baskets.count()
    B.frequent_sets(baskets, n_baskets).write.parquet(f"{out}/sets")
    table = _save(spark, B.basket_rules(spark.read.parquet(f"{out}/sets"), n_baskets), out)
    return JobOutput(table, {"sets": f"{out}/sets", "table": f"{out}/table"})


def search_index_job(spark: SparkSession, input_path: str, out: str, input_format: str = "parquet") -> JobOutput:
    """For each word, the files that hold it, weighted by how telling the word is for the file."""
    out = new_run(out)
    lines = read_input(spark, input_path, input_format, SCHEMAS["text_lines"] if input_format == "parquet" else None)
    n_files = lines.select("source_file").distinct().count()
    table = _save(spark, W.search_index(lines, n_files), out)
    return JobOutput(table, {"table": f"{out}/table"})


# ------------------------------------------------ the jobs over a tables folder


def run_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`word_count_job` over ``text_lines``, into a fresh folder."""
    return word_count_job(spark, table_path(tables_dir, "text_lines"), new_work_dir(spark, "word_count_job")).result


def run_combined_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`combined_word_count_job` over ``text_lines``, into a fresh folder."""
    out = new_work_dir(spark, "combined_word_count_job")
    return combined_word_count_job(spark, table_path(tables_dir, "text_lines"), out).result


def run_host_mean_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`host_mean_size_job` over ``access_log_lines``, into a fresh folder."""
    out = new_work_dir(spark, "host_mean_size_job")
    return host_mean_size_job(spark, table_path(tables_dir, "access_log_lines"), out).result


def run_combined_host_mean_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`combined_host_mean_size_job` over ``access_log_lines``, into a fresh folder."""
    out = new_work_dir(spark, "combined_host_mean_size_job")
    return combined_host_mean_size_job(spark, table_path(tables_dir, "access_log_lines"), out).result


def run_pair_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pair_frequency_job` over ``item_seq_lines``, into a fresh folder."""
    out = new_work_dir(spark, "pair_frequency_job")
    return pair_frequency_job(spark, table_path(tables_dir, "item_seq_lines"), out).result


def run_stripe_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`stripe_frequency_job` over ``item_seq_lines``, into a fresh folder."""
    out = new_work_dir(spark, "stripe_frequency_job")
    return stripe_frequency_job(spark, table_path(tables_dir, "item_seq_lines"), out).result


def run_hybrid_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`hybrid_frequency_job` over ``item_seq_lines``, into a fresh folder."""
    out = new_work_dir(spark, "hybrid_frequency_job")
    return hybrid_frequency_job(spark, table_path(tables_dir, "item_seq_lines"), out).result


def run_log_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`log_analytics_job` over ``access_log_lines``."""
    return log_analytics_job(spark, table_path(tables_dir, "access_log_lines"))


def run_site_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`site_visits_job` over ``access_log_lines``, into a fresh folder."""
    return site_visits_job(spark, table_path(tables_dir, "access_log_lines"), new_work_dir(spark, "site_visits_job")).result


def run_basket_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`basket_rules_job` over ``item_seq_lines``, into a fresh folder."""
    return basket_rules_job(spark, table_path(tables_dir, "item_seq_lines"), new_work_dir(spark, "basket_rules_job")).result


def run_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`search_index_job` over ``text_lines``, into a fresh folder."""
    return search_index_job(spark, table_path(tables_dir, "text_lines"), new_work_dir(spark, "search_index_job")).result


_JOBS = {
    "word_count": word_count_job,
    "combined_word_count": combined_word_count_job,
    "host_mean_size": host_mean_size_job,
    "combined_host_mean_size": combined_host_mean_size_job,
    "pair_frequency": pair_frequency_job,
    "stripe_frequency": stripe_frequency_job,
    "hybrid_frequency": hybrid_frequency_job,
    "site_visits": site_visits_job,
    "basket_rules": basket_rules_job,
    "search_index": search_index_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyloom.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted([*_JOBS, "log_analytics"]))
    parser.add_argument("input", help="input table or text files")
    parser.add_argument("output", nargs="?", help="target folder; each run adds a folder of its own (not used by log_analytics)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyloom-{args.job}").getOrCreate()
    if args.job == "log_analytics":
        log_analytics_job(spark, args.input, args.format).show(200, truncate=False)
        return 0
    if not args.output:
        parser.error("an output folder is required")
    done = _JOBS[args.job](spark, args.input, args.output, args.format)
    if done.rejected is not None:
        print(f"rejected lines: {done.rejected} (in {done.paths['rejected']})", file=sys.stderr)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
