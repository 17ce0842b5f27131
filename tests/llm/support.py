"""Small documents that the tests of this folder share.  All text is made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, size int"


def documents(spark, texts, langs=(), sources=()):
    """A row per text, with columns whose names the operators also use for results."""
    rows = [
        (i, t, langs[i] if i < len(langs) else None, sources[i] if i < len(sources) else None, None, 0.5, "x", 1)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "word", "Same text here", "same TEXT here", "Same text here", "É A é a", "!!! ??? ***", "x" * 50_000]
