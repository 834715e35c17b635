"""Decoding of raw text bytes whose encoding changed between waves.

Older waves store text as Latin-1, newer ones as UTF-8. Decoding is done with
built-in expressions: a value that is already valid UTF-8 is never converted
twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEGACY_CUTOFF = 2013
REPLACEMENT_CHAR = "�"

STAND_IN = "\ufdd0"  # a code point reserved for use inside programs


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_dropping_invalid(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences; replacement characters in the text itself stay."""
    as_text = _col(raw).cast("string")
    marked = F.replace(as_text, F.lit(REPLACEMENT_CHAR), F.lit(STAND_IN))
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(
        F.replace(F.replace(F.make_valid_utf8(marked), F.lit(REPLACEMENT_CHAR), F.lit("")), F.lit(STAND_IN), F.lit(REPLACEMENT_CHAR))
    )


def latin1_unless_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8 when they are valid UTF-8, else as Latin-1."""
    as_text = _col(raw).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(
        F.decode(_col(raw), "ISO-8859-1")
    )


def transcode_legacy(raw: Column | str, wave: Column | str, cutoff: int = LEGACY_CUTOFF) -> Column:
    """Text of raw bytes: Latin-1 before ``cutoff`` (unless valid UTF-8), UTF-8 from it.

    NULL stays NULL; case, blanks and every other character are kept.
    """
    return F.when(_col(wave) < F.lit(cutoff), latin1_unless_utf8(raw)).otherwise(
        utf8_dropping_invalid(raw)
    )


def transcode_columns(df, columns, wave: str = "wave", cutoff: int = LEGACY_CUTOFF):
    """``df`` with each binary column of ``columns`` decoded by :func:`transcode_legacy`."""
    wanted = set(columns)
    return df.select(*[transcode_legacy(F.col(c), F.col(wave), cutoff).alias(c) if c in wanted else F.col(c)
                       for c in df.columns])
