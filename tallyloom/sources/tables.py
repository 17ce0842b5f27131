"""Readers for the raw tables, each with a fixed schema.

Tables are Parquet, one dataset per name under a folder.  Reading with a fixed
schema means no inference job and a stable result type; Catalyst then prunes
unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the raw tables, by table name.
SCHEMAS: dict[str, str] = {
    "access_log_lines": (
        "line_id bigint, log_file string, byte_offset bigint, line string, ingested_at timestamp"
    ),
    "text_lines": "line_id bigint, source_file string, line_no bigint, line string",
    "item_seq_lines": "line_id bigint, source_file string, line string",
    "host_size_partials": (
        "partial_id bigint, batch_id bigint, host string, sum_bytes bigint, "
        "n_requests bigint, written_at timestamp"
    ),
    "token_count_partials": (
        "partial_id bigint, batch_id bigint, token string, n bigint, written_at timestamp"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
