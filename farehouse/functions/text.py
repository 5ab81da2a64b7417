"""Normalisation of manually entered codes and flags in for-hire records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_code(code: Column | str) -> Column:
    """Trim a code and uppercase its ASCII letters, returning null if it is blank."""
    normalised = F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)
    return F.when(F.trim(code) != "", normalised)


def is_yes(flag: Column | str) -> Column:
    """Convert a Y/N flag to a boolean, treating null as false."""
    return F.coalesce(F.trim(flag).isin("Y", "y"), F.lit(False))
