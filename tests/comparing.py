"""Comparable rows of Spark and DuckDB results over the same tables."""

from __future__ import annotations

import math

TABLES = [
    "articles", "article_messages", "blocked_terms", "blocklist_updates", "stopword_lines", "lexicon",
    "segmented_lines", "mixture_lines", "lda_topics", "documents", "embeddings", "pages",
]


def duck(base: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def normalize(value):
    """Comparable form of a result value: lists become tuples, floats are
    rounded to 9 significant digits."""
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return str(value)
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
