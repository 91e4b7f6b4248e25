"""Small column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewgate.config import THRESHOLD

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def author_key(author: Column) -> Column:
    """Author name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(author, r"^\s+|\s+$", ""))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; null when the denominator is 0 or null."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def decision(probability: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the probability reaches the threshold (inclusive), else 0; null stays null."""
    return F.when(probability >= F.lit(float(threshold)), F.lit(1)).when(
        probability.isNotNull(), F.lit(0))


def histogram_bin(p: Column, bins: int = 20) -> Column:
    """0-based bin of p among ``bins`` equal bins on 0..1 whose edges are
    ``i * (1 / bins)`` as doubles; the last bin also holds 1.0.

    The edges are products in binary floating point, so some lie just above
    their decimal value (0.6 falls in bin 11 of 20); the guess ``floor(p * bins)``
    is corrected against the two neighbouring edges.
    """
    width = F.lit(1.0 / bins)
    guess = F.floor(p * F.lit(float(bins)))
    fixed = (F.when(p < guess * width, guess - 1)
             .when(p >= (guess + 1) * width, guess + 1)
             .otherwise(guess))
    return F.least(fixed, F.lit(bins - 1)).cast("int")


def in_unit_interval(p: Column) -> Column:
    return (p >= 0.0) & (p <= 1.0)
