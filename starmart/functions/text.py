"""Text cleaning rules applied when raw extracts are conformed.

All three rules are plain Column expressions, so they stay inside whole-stage
code generation and run on the executors.

* ``clean_text`` (rule T): strip leading and trailing spaces only (tabs and
  other white space are kept), then turn the null tokens into SQL null.
* ``title_words`` (rule Ti): rule T, then every space-separated word gets an
  upper-case first character and lower-case rest (``anne-marie`` gives
  ``Anne-marie``; scripts without case are unchanged).
* ``upper_code`` (rule U): rule T, then upper case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the source systems export in place of a missing value. Matching
# is exact and case-sensitive: 'Null' is a real value.
NULL_TOKENS = ("", "NULL", "null", "None")

# A plain decimal number as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Rule T: trim spaces, then map the null tokens to null."""
    trimmed = F.trim(_col(c).cast("string"))
    return F.when(trimmed.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def title_words(c: str | Column) -> Column:
    """Rule Ti: rule T, then title case per space-separated word."""
    return F.initcap(clean_text(c))


def upper_code(c: str | Column) -> Column:
    """Rule U: rule T, then upper case."""
    return F.upper(clean_text(c))


def text_to_double(c: str | Column, lenient: bool = False, label: str = "value") -> Column:
    """Rule T, then read a plain decimal number as a double.

    Null tokens give null. Text that is not a decimal number fails the job with
    the offending value in the message, or gives null when ``lenient`` is set.
    """
    cleaned = clean_text(c)
    is_number = cleaned.rlike(DECIMAL_TEXT)
    bad = F.raise_error(F.concat(F.lit(f"{label} is not a decimal number: '"), cleaned, F.lit("'")))
    return (
        F.when(cleaned.isNull(), F.lit(None).cast("double"))
        .when(is_number, cleaned.cast("double"))
        .otherwise(F.lit(None).cast("double") if lenient else bad.cast("double"))
    )
