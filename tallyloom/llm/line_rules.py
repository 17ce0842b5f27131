"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

Each line is judged on its own: is it ordinary punctuated text, a piece of
navigation, or boilerplate?  Lines that fail are removed.  A document is kept
if enough of its words remain.  Two measures of the whole document decide
beforehand whether it is worth looking at: it has few words, or much of it
repeats.

Everything is a DataFrame expression over one row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import WORD

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

BARS = "|>»›•"
# A line is navigation or boilerplate only with a bar, or a phrase, for every so many words.
WORDS_PER_BAR = 8
WORDS_PER_PHRASE = 20
# Licence and rights notices, cookie and script notices, site footers; in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "general public license",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie",
    "enable javascript",
    "subscribe to our",
    "click here",
    "©",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _count_any(text: Column, characters: str) -> Column:
    """How often any of ``characters`` occurs.  One search each is faster than one pass that maps every character."""
    return reduce(
        add, [(F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))).cast("long") for c in characters]
    )


def _has_boilerplate(text: Column) -> Column:
    return _let(F.lower(text), lambda t: reduce(or_, [t.contains(p) for p in BOILERPLATE]))


def _is_noisy(line: Column) -> Column:
    """Punctuation: over two marks, and more than one for every four words, are symbols or doubled ``!`` and ``?``."""
    noise = _count_any(line, SYMBOLS) + F.regexp_count(line, F.lit("[!?]{2}"))
    return (noise > 2) & (noise * 4 > F.regexp_count(line, F.lit(WORD)))


def _is_navigation(line: Column) -> Column:
    """Navigation: items between three bars, arrows or bullets or more, at least one for every eight words."""
    bars = _count_any(line, BARS)
    return (bars > 2) & (bars * WORDS_PER_BAR >= F.regexp_count(line, F.lit(WORD)))


def _is_boilerplate(line: Column) -> Column:
    """Boilerplate: at least one listed phrase for every twenty words, so that a mention in a long text is no reason."""
    phrases = F.regexp_count(F.lower(line), F.lit("|".join(BOILERPLATE)))
    return _has_boilerplate(line) & (phrases * WORDS_PER_PHRASE >= F.regexp_count(line, F.lit(WORD)))


def line_passes(line: Column) -> Column:
    """Whether a line is text worth keeping by the rules on punctuation, navigation and boilerplate."""
    return ~(_is_noisy(line) | _is_navigation(line) | _is_boilerplate(line))


def _may_fail(text: Column, n_symbols: Column) -> Column:
    """False only for texts in which every line passes, so that those are not judged line by line."""
    marks = reduce(or_, [text.contains(c) for c in ("!!", "??", "!?", "?!", *BARS)])
    return (n_symbols > 0) | marks | _has_boilerplate(text)


def _covered(windows: Column) -> Column:
    """How many words the windows cover that share their hash with another; ``windows`` are sorted ``(h, at)``."""

    def again(x: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(windows, i - 1)["h"] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False))

    def added(places: Column) -> Column:
        # Each window adds the words up to the next one's start, at most its own.
        size = F.lit(WINDOW_WORDS)
        own = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, size), size))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(F.sort_array(F.transform(F.filter(windows, again), lambda x: x["at"])), added)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW_WORDS`` words that the text holds twice or more."""

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(placed, _covered))

    last = F.size(words) - WINDOW_WORDS
    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS))),
    )
    return F.coalesce(F.when(last > 0, _let(windows, repeated)), F.lit(0).cast("long"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """What the rules find in every row of ``docs``, from its whole ``text``.

    Columns: ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in windows of eight that occur again;
    ``clean_text``, the lines with a word that pass; ``n_clean_words``;
    ``base_failed``, too few words or too many repeated; and ``kept``.
    A null text has no words and an empty ``clean_text``.
    """
    text = F.coalesce("text", F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    def of_lines(n_symbols: Column) -> Column:
        def judged(lines: Column) -> Column:
            clean = F.when(_may_fail(text, n_symbols), F.filter(lines, line_passes)).otherwise(lines)
            return F.struct(
                n_symbols.alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _let(
                    clean, lambda c: F.struct(F.array_join(c, "\n").alias("text"), (F.size(c) == F.size(lines)).alias("whole"))
                ).alias("clean"),
            )

        return _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), judged)

    found = docs.select(
        "doc_id",
        _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("w"),
        _let(_count_any(text, SYMBOLS), of_lines).alias("l"),
    )
    clean_words = F.when(F.col("l.clean.whole"), F.col("w.n_words")).otherwise(
        F.regexp_count(F.col("l.clean.text"), F.lit(WORD)).cast("long")
    )
    counted = found.select(
        "doc_id", "w.*", "l.n_symbols", "l.n_dup_lines", clean_words.alias("n_clean_words"), F.col("l.clean.text").alias("clean_text")
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    lost = 100 * (F.col("n_words") - F.col("n_clean_words")) > MAX_LOST_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats).withColumn(
        "kept", ~F.col("base_failed") & ~lost
    )
