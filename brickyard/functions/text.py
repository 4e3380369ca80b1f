"""Column expressions for comparing names, keys and flags.

Names (themes, sets) compare the way the catalog's original database did:
ignoring case and trailing spaces, while leading spaces, inner spaces and
Unicode forms still count. Keys (set and part numbers) always compare as
exact text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key(c: Column | str) -> Column:
    """Grouping key for a name: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def name_equals(c: Column | str, value: str) -> Column:
    return name_key(c) == name_key(F.lit(value))


def name_like(c: Column | str, pattern: str) -> Column:
    """Case-insensitive LIKE over the whole name (``%`` any run, ``_`` one character)."""
    return (F.col(c) if isinstance(c, str) else c).ilike(pattern)


def not_spare(c: Column | str) -> Column:
    """True when a line is explicitly not a spare ('f' or 'false' in any case)."""
    return F.lower(F.col(c) if isinstance(c, str) else c).isin("f", "false")


def is_spare(c: Column | str) -> Column:
    """True when a line is explicitly a spare ('t' or 'true' in any case)."""
    return F.lower(F.col(c) if isinstance(c, str) else c).isin("t", "true")


def bounded_text(c: Column | str, length: int) -> Column:
    """The first ``length`` characters of a value written as text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col.cast("string"), 1, length)


def fail_if_longer(c: Column, length: int, what: str) -> Column:
    """Pass the value through, failing the job when it exceeds ``length`` characters."""
    return F.when(F.length(c) > length, F.raise_error(F.lit(f"{what} longer than {length} characters"))).otherwise(c)


def fold_name(s: str | None) -> str | None:
    """NFC, full case folding, outer white space removed and inner runs collapsed."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")
