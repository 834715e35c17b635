"""Accent and case folding of labels, for searching regardless of case and accents.

Folding is canonical decomposition (NFD), then removal of every non-spacing mark
(Unicode category ``Mn``), then Unicode lower-casing. ``ñ`` becomes ``n`` while
``ß`` and ``œ`` stay, because they have no canonical decomposition. Spark has no
built-in NFD, so the columns are folded in an Arrow-batched pandas UDF; repeated
labels inside a batch are folded once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def strip_accents_text(text: str | None) -> str | None:
    """NFD, then drop every non-spacing mark. ``None`` stays ``None``."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def fold_text_value(text: str | None) -> str | None:
    """Fold one Python string: strip accents, then lower-case."""
    stripped = strip_accents_text(text)
    return None if stripped is None else stripped.lower()


def _map_unique(series: pd.Series, fn) -> pd.Series:
    # Labels repeat heavily across waves; fold each distinct value once per batch.
    uniques = series.dropna().unique()
    mapping = {value: fn(value) for value in uniques}
    return series.map(mapping)


@pandas_udf(StringType())
def _strip_accents_udf(values: pd.Series) -> pd.Series:
    return _map_unique(values, strip_accents_text)


@pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return _map_unique(values, fold_text_value)


def strip_accents(col: Column | str) -> Column:
    """Column of ``col`` with accents removed and case kept."""
    return _strip_accents_udf(F.col(col) if isinstance(col, str) else col)


def fold_text(col: Column | str) -> Column:
    """Column of ``col`` folded for search: accents removed, lower-cased."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)
