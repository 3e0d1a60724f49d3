"""Genre text to word tokens, as the content-based similarity uses them."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def tokenize(col: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Lower-cased tokens of a text column, left to right, repeats kept, stop words dropped.

    Null text counts as empty and gives an empty array.
    """
    words = english_stop_words() if stop_words is None else stop_words
    tokens = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not words:
        return tokens
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))
