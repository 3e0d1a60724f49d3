r"""Parsing of typed-in ids and numbers.

Requests and uploaded files carry ids as text.  An id is valid when, after
trimming ASCII white space, it is ASCII digits optionally followed by a point
and only zeros ("17.0"); leading zeros are allowed and the value must fit a
64-bit integer.  Patterns end in ``\z``: ``$`` would let a final line break pass, and
Unicode has several.  Everything else (empty text, fractions, signs, words,
non-ASCII digits) parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrec.functions.ratings import is_half_step

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def trim_ascii(col: Column) -> Column:
    """Strip leading and trailing ASCII white space."""
    return F.regexp_replace(col, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\\z", "")


def parse_id(col: Column) -> Column:
    """Text to a 64-bit id, or null when the text is not a valid id."""
    text = trim_ascii(col)
    digits = F.regexp_extract(text, "^([0-9]+)(\\.0+)?\\z", 1)
    # most ids are written just as Spark writes them, and patterns take far longer than that comparison
    plain = col.try_cast("bigint")
    return F.when((plain >= 0) & (plain.cast("string") == col), plain).when(text.rlike("^[0-9]+(\\.0+)?\\z"), digits.try_cast("bigint"))


def parse_rating(col: Column) -> Column:
    """Text such as '4' or '3.5' to a rating on the half-step scale, else null."""
    text = trim_ascii(col)
    value = text.try_cast("decimal(20,10)").cast("double")
    # the text itself has to be a half step: a cast could round a near miss onto the scale
    return F.when(text.rlike("^[0-9]+(\\.[05]0*)?\\z") & is_half_step(value), value)


def parse_epoch_seconds(col: Column) -> tuple[Column, Column]:
    """Text to epoch seconds: ``(value, valid)``.

    Empty text is valid and gives null; ASCII digits are epoch seconds;
    'YYYY-MM-DD HH:MM:SS' is read as UTC.  Anything else is invalid.
    """
    text = trim_ascii(col)
    as_number = text.try_cast("bigint")
    as_time = F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                                F.lit("yyyy-MM-dd HH:mm:ssX")))
    is_digits = text.rlike("^[0-9]+\\z")
    is_datetime = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    value = F.when(is_digits, as_number).when(is_datetime, as_time)
    valid = (text == "") | (is_digits & as_number.isNotNull()) | (is_datetime & as_time.isNotNull())
    return value, valid


def fits_int32(col: Column) -> Column:
    """True when a 64-bit id fits the 32-bit ids of Spark ML models."""
    return col.between(-(2 ** 31), 2 ** 31 - 1)


def normalize_id(col: Column, name: str) -> Column:
    """A numeric id such as 17.0 as a 64-bit integer; a fractional id fails the job, naming it."""
    exact = col.cast("decimal(38,6)")
    return F.when(col.isNull(), F.lit(None).cast("bigint")).when(
        exact == F.floor(exact), exact.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not an integer id: "), col.cast("string"))))


def normalize_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn id columns written as text or as floats ('17', '17.0', 17.0) into 64-bit integers.

    Text goes through :func:`parse_id` (malformed text becomes null);
    numbers must be whole, otherwise the job fails with the offending value.
    """
    out = df
    for c in columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            out = out.withColumn(c, parse_id(F.col(c)))
        else:
            out = out.withColumn(c, normalize_id(F.col(c), c))
    return out
