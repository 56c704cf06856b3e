"""Numeric guards: undefined values (NaN, infinity, zero divisors) become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.text import WHITESPACE


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, infinities included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or zero."""
    return F.when(denominator != 0, numerator / denominator)


# Longest leading decimal number, as JavaScript's parseFloat reads it (optional sign, digits with an
# optional fraction or a bare fraction, optional exponent, or the word Infinity).
LEADING_NUMBER = r"^[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_number_token(text: Column) -> Column:
    """The longest leading decimal number of a string after leading Unicode whitespace ('' if none)."""
    stripped = F.regexp_replace(text, f"^[{WHITESPACE}]+", "")
    return F.regexp_extract(stripped, LEADING_NUMBER, 0)


def number_from_token(token: Column) -> Column:
    """The double value of a token from :func:`leading_number_token`; NULL for ''."""
    signless = F.regexp_replace(token, r"^[+-]", "")
    inf = F.lit(float("inf"))
    value = (F.when(signless == "Infinity", F.when(token.startswith("-"), -inf).otherwise(inf))
             .otherwise(token.try_cast("double")))
    return F.when(token == "", F.lit(None).cast("double")).otherwise(value)


def lenient_number(text: Column) -> Column:
    """Read the longest leading number of a string after leading Unicode whitespace, else NULL.

    ``'12.5kg'`` gives 12.5, ``' 3e2x'`` 300, ``'1e'`` 1, ``'0x1F'`` 0 and ``'1e999'`` +infinity.
    For many rows, compute :func:`leading_number_token` in its own projection first.
    """
    return number_from_token(leading_number_token(text))
