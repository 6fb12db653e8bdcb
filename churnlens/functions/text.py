"""Text cleaning and matching for surnames and partner keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions._col import as_col

JUNK = "?"


def strip_junk(text: str | Column, junk: str = JUNK) -> Column:
    """Remove every occurrence of ``junk``; everything else is kept as delivered."""
    return F.replace(as_col(text), F.lit(junk), F.lit(""))


def ends_with(text: str | Column, suffix: str) -> Column:
    """Whether ``text`` ends with ``suffix``, without regard to case and accents."""
    return F.collate(as_col(text), "UNICODE_CI_AI").endswith(F.collate(F.lit(suffix), "UNICODE_CI_AI"))


def key_owner(key: str | Column) -> Column:
    """The customer id before the first ``_`` of a partner key, as a number.

    NULL if there is no ``_`` or the text before it is not the plain decimal
    form of a number, such as ``007``.
    """
    k = as_col(key)
    text = F.when(F.instr(k, "_") > 0, F.substring_index(k, "_", 1))
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def customer_key(customer_id: str | Column, surname: str | Column) -> Column:
    """``<customer_id>_<surname>``; NULL when either part is NULL."""
    return F.concat(as_col(customer_id).cast("string"), F.lit("_"), as_col(surname))
