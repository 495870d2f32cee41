"""Text decoding and tokenising for the search and request logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words dropped from search and request tokens after lower-casing.
STOP_WORDS = ("a", "an", "the")


def decode_utf8(value: Column | str) -> Column:
    """Bytes -> text; each maximal invalid subpart becomes one U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def tokens(df: DataFrame, line_col: str, token_col: str = "token",
           stop_words: tuple[str, ...] = STOP_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line.

    Lines split on the space character only; empty tokens are dropped; tokens
    are lower-cased with the default Unicode mapping; stop words go.  Tabs,
    newlines and punctuation stay inside tokens, and repeats all count.
    """
    exploded = df.select(*keep, F.explode(F.split(F.col(line_col), " ", -1)).alias("_tok"))
    lowered = exploded.where(F.col("_tok") != "").select(*keep, F.lower("_tok").alias(token_col))
    if stop_words:
        lowered = lowered.where(~F.col(token_col).isin(*stop_words))
    return lowered


def token_set(line: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """The different tokens of a line, as :func:`tokens` splits it, in the order of
    their code points."""
    found = F.transform(F.split(F.col(line) if isinstance(line, str) else line, " ", -1), F.lower)
    return F.array_sort(F.array_distinct(F.filter(found, lambda t: (t != "") & ~t.isin(*stop_words))))
