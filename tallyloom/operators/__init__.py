"""DataFrame operators: words, co-occurrence, logs, partial merges, results, sketches, graphs."""
