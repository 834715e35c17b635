"""Small helpers shared by the text operators: Arrow column functions and text as bytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def arrow_column(fn: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """Wrap a function of one Arrow array as a column function returning type ``returns``."""

    def call(values: pa.Array) -> pa.Array:
        return fn(values)

    return F.arrow_udf(call, returns)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [b or b"" for b in texts.cast(pa.large_binary()).to_pylist()]


def bytes_of_each(texts: pa.Array) -> Iterator[bytes]:
    """What :func:`as_bytes` gives, one text after another, so that a large batch is never held twice."""
    return (t.as_py() or b"" for t in texts.cast(pa.large_binary()))


def as_text(texts: pa.Array) -> list[str]:
    """Each text as a Python string; a null text counts as empty."""
    return [t or "" for t in texts.to_pylist()]
