"""Item co-occurrence queries over basket lines, event sequences, conversations and documents.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import split_items
from tallyloom.operators import cooccurrence as C
from tallyloom.operators import embeddings as V
from tallyloom.operators import graphs as G
from tallyloom.operators import prediction as M
from tallyloom.operators.words import word_count
from tallyloom.sources.tables import read_table

BASKETS = "item_seq_lines"


def basket_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, items)`` of every basket line."""
    return C.item_sequences(read_table(spark, tables_dir, BASKETS))


def basket_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, neighbor)`` neighbor events of every basket line."""
    return C.neighbor_events(basket_sequences(spark, tables_dir))


def basket_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, neighbor, n)`` over every basket line."""
    return C.pair_counts(basket_events(spark, tables_dir))


def basket_relative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, neighbor, n, total, freq)`` over every basket line."""
    return C.sequence_frequencies(basket_sequences(spark, tables_dir))


def item_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket line as an ordered item array."""
    return basket_sequences(spark, tables_dir)


def neighbor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every neighbor event with its line and positions."""
    return C.neighbor_pairs(basket_sequences(spark, tables_dir))


def occurrence_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurrence with neighbors, the map of neighbor counts in its neighborhood."""
    return C.occurrence_stripes(basket_sequences(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse directed co-occurrence matrix of the basket lines."""
    return basket_pair_counts(spark, tables_dir)


def item_neighbor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbor events per item."""
    return C.item_totals(basket_events(spark, tables_dir))


def pair_relative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each neighbor's share of its item's neighbor events."""
    return basket_relative_frequencies(spark, tables_dir)


def item_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, its neighbor counts as one map with the total."""
    return C.distributions(basket_pair_counts(spark, tables_dir))


def item_occurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each whitespace-separated item occurs in the basket lines."""
    counts = word_count(read_table(spark, tables_dir, BASKETS))
    return counts.select(F.col("word").alias("item"), "n")


def most_likely_next_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, its most frequent neighbor with count, total and share."""
    return C.most_likely_next(basket_pair_counts(spark, tables_dir))


def top_neighbors_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, its three most frequent neighbors with counts and shares."""
    return C.top_neighbors(basket_relative_frequencies(spark, tables_dir), 3)


def two_step_neighbor_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of reaching each item from another through one intermediate neighbor."""
    return C.two_step_frequencies(basket_relative_frequencies(spark, tables_dir))


# ------------------------------------------------ sequences spread over rows


def event_type_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, neighbor)`` events of per-user event-type sequences ordered by ts, event_id, type."""
    events = read_table(spark, tables_dir, "events")
    return C.ordered_neighbor_events(events, "user_id", ["ts", "event_id"], "event_type")


def event_type_pair_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequencies of the event types each user does next before repeating one."""
    return C.relative_frequencies(C.pair_counts(event_type_events(spark, tables_dir)))


def event_type_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, the map of following event types with counts and the total."""
    return C.distributions(C.pair_counts(event_type_events(spark, tables_dir)))


def conversation_role_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative frequencies of the roles that follow each role within conversations."""
    turns = read_table(spark, tables_dir, "conversations")
    events = C.ordered_neighbor_events(turns, "conv_id", ["turn"], "role")
    return C.relative_frequencies(C.pair_counts(events))


def documents_word_pair_frequencies(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """Relative frequencies of following words within the lines of the documents' texts.

    A line of n words makes up to n * n / 2 pairs, so a file split of long lines
    is far more work than one task should have.  The lines are therefore dealt
    to ``tasks`` tasks, by default four for each core of the cluster, and never
    to fewer than the input has splits.
    """
    lines = C.lines_of_texts(read_table(spark, tables_dir, "documents"))
    tasks = max(tasks or 4 * spark.sparkContext.defaultParallelism, lines.rdd.getNumPartitions())
    lines = lines.repartition(tasks)
    return C.sequence_frequencies(lines.select(split_items("line").alias("items")))


def heavy_pairs(seqs: DataFrame, share: float = 0.001) -> DataFrame:
    """``(item, neighbor, n_est)``: pairs holding at least ``share`` of all neighbor events.

    Counts are exact (``n_est`` equals the count): the event total is one
    scalar aggregate over occurrences, without expanding the events, and the
    pair counts are the usual partial-then-final aggregation.
    """
    total = C.neighbor_event_count(seqs)
    counts = C.pair_counts(C.neighbor_events(seqs))
    heavy = counts.where(F.col("n").cast("double") >= F.lit(share * total))
    return heavy.select("item", "neighbor", F.col("n").cast("double").alias("n_est"))


def approx_heavy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-neighbor pairs with at least 0.1% of all neighbor events of the basket lines."""
    return heavy_pairs(basket_sequences(spark, tables_dir))


def item_chain_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, rank)``: long-run share of each item under the damped following-item chain.

    The chain moves from an item to one of its neighbors with the pair's
    relative frequency; with probability 0.15 (and from items without
    neighbors) it jumps to a uniformly chosen item.  Ranks sum to 1.
    """
    ranks = G.damped_chain_ranks(basket_relative_frequencies(spark, tables_dir))
    return ranks.select(F.col("node").alias("item"), "rank")


def item_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item, component, component_size)``: items grouped by following relations.

    Items are joined when one follows the other anywhere; each group is named
    by its smallest member in UTF-8 byte order.
    """
    edges = G.undirected_edges(basket_pair_counts(spark, tables_dir))
    comps = G.connected_components(edges)
    return comps.select(F.col("node").alias("item"), "component", "component_size")


def next_item_model(spark: SparkSession, tables_dir: str, held_out_share: float = 0.2) -> DataFrame:
    """How well relative frequencies from most basket lines rank the following items of the rest.

    Lines are split by a hash of ``line_id``: ``held_out_share`` of them are
    held out, the others train the pair counts.  For every held-out neighbor
    event the trained ranking of the item's neighbors is consulted.  One row:
    the held-out share, held-out events, hit rates at 1, 3 and 10, mean
    reciprocal rank and the share of held-out events whose item was seen.
    """
    lines = read_table(spark, tables_dir, BASKETS)
    test_flag = M.held_out("line_id", held_out_share)
    train = C.pair_counts(C.neighbor_events(C.item_sequences(lines.where(~test_flag))))
    test = C.pair_counts(C.neighbor_events(C.item_sequences(lines.where(test_flag))))
    scores = M.ranking_scores(M.neighbor_ranking(train), test)
    return scores.select(F.lit(held_out_share).alias("held_out_share"), "*")


def item_embeddings(spark: SparkSession, tables_dir: str, dim: int = 16) -> DataFrame:
    """``(item, follower_vector, leader_vector)`` learned from the basket pair counts.

    Items that follow similar items get close follower vectors; items
    followed by similar items get close leader vectors.
    """
    return V.item_vectors(basket_pair_counts(spark, tables_dir), dim=dim)


# ------------------------------------------------------- reference SQL (DuckDB)
#
# Independent statements of what the queries above return, for DuckDB over the
# tables registered as views under their names.  Neighbor events are written
# as a range self-join: an occurrence at ``pos`` pairs with every later
# position of its sequence before the item's next occurrence (``lead``).


def _items_of(line: str) -> str:
    """DuckDB expression: a basket line split on single spaces (one trailing CR removed)."""
    s = f"(CASE WHEN suffix({line}, chr(13)) THEN {line}[1:-2] ELSE {line} END)"
    return f"(CASE WHEN rtrim({s}, ' ') = '' AND {s} <> '' THEN []::VARCHAR[] ELSE string_split(rtrim({s}, ' '), ' ') END)"


def _events_sql(positions: str) -> str:
    """Neighbor events ``(seq_id, pos, item, neighbor_pos, neighbor)`` of a ``(seq_id, pos, item)`` relation."""
    return f"""
WITH t AS ({positions}),
a AS (SELECT *, lead(pos) OVER (PARTITION BY seq_id, item ORDER BY pos) AS stop FROM t),
ev AS (
  SELECT a.seq_id, a.pos, a.item, b.pos AS neighbor_pos, b.item AS neighbor
  FROM a JOIN t b ON a.seq_id = b.seq_id AND b.pos > a.pos AND (a.stop IS NULL OR b.pos < a.stop)
)
"""


BASKET_POSITIONS_SQL = f"""
SELECT line_id AS seq_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
FROM (SELECT line_id, {_items_of('line')} AS items FROM item_seq_lines)
"""

BASKET_EVENTS_SQL = _events_sql(BASKET_POSITIONS_SQL)

ITEM_SEQUENCES_SQL = f"SELECT line_id, {_items_of('line')} AS items FROM item_seq_lines"

NEIGHBOR_PAIRS_SQL = BASKET_EVENTS_SQL + """
SELECT seq_id AS line_id, pos, item, neighbor_pos, neighbor FROM ev
"""

PAIR_COUNTS_SQL = BASKET_EVENTS_SQL + "SELECT item, neighbor, count(*) AS n FROM ev GROUP BY item, neighbor"

ITEM_NEIGHBOR_TOTALS_SQL = BASKET_EVENTS_SQL + "SELECT item, count(*) AS total FROM ev GROUP BY item"

_RELATIVE = """
, p AS (SELECT item, neighbor, count(*) AS n FROM ev GROUP BY item, neighbor),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY item) AS BIGINT) AS total FROM p)
"""

PAIR_RELATIVE_FREQUENCIES_SQL = BASKET_EVENTS_SQL + _RELATIVE + """
SELECT item, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM r
"""

MOST_LIKELY_NEXT_ITEM_SQL = BASKET_EVENTS_SQL + _RELATIVE + """
SELECT item, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY n DESC, neighbor) AS k FROM r) WHERE k = 1
"""

TOP_NEIGHBORS_PER_ITEM_SQL = BASKET_EVENTS_SQL + _RELATIVE + """
SELECT item, CAST(k AS INTEGER) AS rank, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY n DESC, neighbor) AS k FROM r) WHERE k <= 3
"""

TWO_STEP_NEIGHBOR_FREQUENCIES_SQL = BASKET_EVENTS_SQL + _RELATIVE + """
, f AS (SELECT item, neighbor, CAST(n AS DOUBLE) / total AS p FROM r)
SELECT a.item, b.neighbor AS target, sum(a.p * b.p) AS prob2
FROM f a JOIN f b ON a.neighbor = b.item GROUP BY a.item, b.neighbor
"""

ITEM_OCCURRENCE_COUNTS_SQL = r"""
SELECT item, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS item FROM item_seq_lines)
GROUP BY item
"""

PAIR_LISTING_SQL = BASKET_EVENTS_SQL + _RELATIVE + """
SELECT item, neighbor, item || ',' || neighbor AS key, CAST(n AS VARCHAR) || '/' || CAST(total AS VARCHAR) AS value FROM r
UNION ALL
SELECT DISTINCT item, NULL, item || ',*', CAST(total AS VARCHAR) FROM r
"""


def _stripe_listing_sql(separator: str) -> str:
    return BASKET_EVENTS_SQL + _RELATIVE + f"""
SELECT item, string_agg('(' || neighbor || ' ' || CAST(n AS VARCHAR) || '/' || CAST(total AS VARCHAR) || ')', '{separator}' ORDER BY neighbor)
       || '{separator}' AS value
FROM r GROUP BY item
"""


STRIPE_LISTING_SQL = _stripe_listing_sql(" ")
HYBRID_LISTING_SQL = _stripe_listing_sql("")

EVENT_TYPE_PAIR_FREQUENCIES_SQL = _events_sql("""
SELECT user_id AS seq_id, event_type AS item,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) - 1 AS pos
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
""") + _RELATIVE + """
SELECT item, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM r
"""

CONVERSATION_ROLE_TRANSITIONS_SQL = _events_sql("""
SELECT conv_id AS seq_id, role AS item,
       row_number() OVER (PARTITION BY conv_id ORDER BY turn, role) - 1 AS pos
FROM conversations WHERE conv_id IS NOT NULL AND turn IS NOT NULL AND role IS NOT NULL
""") + _RELATIVE + """
SELECT item, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM r
"""

DOCUMENTS_WORD_PAIR_FREQUENCIES_SQL = _events_sql(f"""
SELECT seq_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
FROM (SELECT row_number() OVER () AS seq_id, {_items_of('line')} AS items
      FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL))
""") + _RELATIVE + """
SELECT item, neighbor, n, total, CAST(n AS DOUBLE) / total AS freq FROM r
"""
