"""Column expressions that clean the feeds' irregular text.

All of them are built from Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefix of every measure and station URL in the feeds.
ID_PREFIX = "http://gauges.example.invalid/monitoring/id/"
MEASURE_PREFIX = ID_PREFIX + "measures/"
STATION_PREFIX = ID_PREFIX + "stations/"

# Separator of several numbers inside one archive value.
PIPE = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_first(c: str | Column, prefix: str) -> Column:
    """Remove the first occurrence of ``prefix``, keeping the text around it.

    Text without the exact prefix (another scheme, another case) is unchanged and NULL
    stays NULL. Plain ``instr``/``substring`` arithmetic, no regular expression.
    """
    c = _col(c)
    pos = F.instr(c, prefix)
    return F.when(
        pos > 0,
        F.concat(F.substring(c, F.lit(1), pos - 1), F.substring(c, pos + len(prefix), F.lit(1 << 30))),
    ).otherwise(c)


def is_json_array(c: str | Column) -> Column:
    """True when the text, blanks around it ignored, is a whole JSON array."""
    t = F.trim(_col(c))
    return t.startswith("[") & t.endswith("]") & F.json_array_length(t).isNotNull()


def first_or_scalar(c: str | Column) -> Column:
    """First element of a JSON-array text (NULL for ``[]`` or a null element), else the text."""
    c = _col(c)
    first = F.try_variant_get(F.try_parse_json(F.trim(c)), "$[0]", "string")
    return F.when(is_json_array(c), first).otherwise(c)


def compact_or_scalar(c: str | Column) -> Column:
    """An array text as compact JSON (no blanks between elements), a scalar as delivered."""
    c = _col(c)
    return F.when(is_json_array(c), F.to_json(F.try_parse_json(F.trim(c)))).otherwise(c)


#: Decimal numbers with an optional exponent, and NaN.
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))$"


def parse_number(c: str | Column) -> Column:
    """Read text as a double, blanks around it ignored; empty is NULL, bad text fails.

    Text that is not a decimal number stops the job, also where a cast alone would take it,
    such as ``2.5d`` or ``0x10p0``. ``NaN`` reads as NaN.
    """
    t = F.trim(_col(c))
    wrong = F.raise_error(F.concat(F.lit("not a number: "), t)).cast("double")
    return F.when(t == "", F.lit(None).cast("double")).when(t.rlike(NUMBER), t.cast("double")).when(t.isNotNull(), wrong)


def live_value(c: str | Column) -> Column:
    """The number a live reading carries: first element of an array, else the scalar."""
    return parse_number(first_or_scalar(c))


def archive_value(c: str | Column) -> Column:
    """The number an archive line carries: the text before the first pipe."""
    return parse_number(F.split_part(_col(c), F.lit(PIPE), F.lit(1)))


def utc_instant(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` as a UTC instant (strict under ANSI mode)."""
    return F.to_timestamp(_col(c), "yyyy-MM-dd'T'HH:mm:ssX")


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(_col(c))


def file_date(c: str | Column) -> Column:
    """The date in an archive file name ``readings-YYYY-MM-DD.csv``."""
    return F.to_date(F.regexp_extract(_col(c), r"readings-(\d{4}-\d{2}-\d{2})\.csv", 1), "yyyy-MM-dd")


def value_text(c: str | Column) -> Column:
    """A double written as plain decimal text (``46.635``), never with an exponent."""
    c = _col(c)
    text = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)
