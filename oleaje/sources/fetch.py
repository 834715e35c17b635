"""Fetching a table of URLs on the executors, one status row per URL.

Each partition fetches its URLs in turn (``file://`` paths, or HTTP(S) with
timeouts) and never raises for a bad URL: the row gets ``ok = false`` and an
error text instead. Network failures are retried; an HTTP error status is not.
With a destination folder the content is streamed to a file there (written
under a temporary name, then renamed, so a retried task never leaves a partial
file); without one it is returned as a binary column.
"""

from __future__ import annotations

import hashlib
import http.client
import os
import time
import urllib.error
import urllib.request
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from oleaje.workspace import local_path

CHUNK = 1 << 20

STATUS_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
]


class FetchError(Exception):
    """A fetch failed in a way that a retry may fix (network, timeout)."""


def _open(url: str, timeout: float):
    if url.startswith("file:"):
        return open(local_path(url), "rb")
    if url.startswith(("http://", "https://")):
        try:
            return urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as e:
            raise PermissionError(f"http {e.code}") from e
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            raise FetchError(str(e)) from e
    raise ValueError(f"unsupported scheme: {url[:20]}")


def _complete(src, size: int) -> None:
    """Raise if the server announced more bytes than came."""
    announced = getattr(src, "headers", {}).get("Content-Length")
    if announced is not None and int(announced) != size:
        raise FetchError(f"{size} of {announced} bytes arrived")


def fetch_one(url: str, dest: str | None, retries: int, timeout: float):
    """``(ok, length, md5, error, path, content)`` for one URL."""
    last = None
    for attempt in range(retries):
        try:
            digest, size, chunks = hashlib.md5(), 0, []
            with _open(url, timeout) as src:
                if dest is not None:
                    name = hashlib.sha1(url.encode("utf-8")).hexdigest()
                    final = os.path.join(dest, name)
                    tmp = f"{final}.{uuid.uuid4().hex}.part"
                    try:
                        with open(tmp, "wb") as out:
                            while chunk := src.read(CHUNK):
                                digest.update(chunk)
                                size += len(chunk)
                                out.write(chunk)
                        _complete(src, size)
                        os.replace(tmp, final)
                    except BaseException:
                        os.remove(tmp)
                        raise
                    return True, size, digest.hexdigest(), None, final, None
                while chunk := src.read(CHUNK):
                    digest.update(chunk)
                    size += len(chunk)
                    chunks.append(chunk)
                _complete(src, size)
            return True, size, digest.hexdigest(), None, None, b"".join(chunks)
        except (FetchError, http.client.IncompleteRead, ConnectionError, TimeoutError) as e:
            last = str(e)
            time.sleep(min(1.0, 0.1 * (attempt + 1)))
        except (OSError, ValueError, http.client.HTTPException) as e:
            return False, None, None, f"{type(e).__name__}: {e}", None, None
    return False, None, None, f"failed after {retries} attempts: {last}", None, None


def fetch_urls(urls: DataFrame, url: str = "url", dest: str | None = None, retries: int = 3,
               timeout: float = 30.0) -> DataFrame:
    """Fetch every URL of ``urls``; the other columns are carried through.

    Adds ``ok, length, md5, error, path, content``: ``length`` and ``md5`` (lower
    hex) describe the bytes read; ``path`` is the staged file under ``dest``
    when given, else ``content`` holds the bytes. ``retries`` must be at least
    1 and ``timeout`` at least 0; invalid values fail before any fetch.
    """
    if not isinstance(retries, int) or retries < 1:
        raise ValueError("retries must be an integer of at least 1")
    if timeout is None or timeout < 0:
        raise ValueError("timeout must be at least 0 seconds")
    if dest is not None:
        os.makedirs(local_path(dest), exist_ok=True)
    target = None if dest is None else local_path(dest)
    out_schema = T.StructType(list(urls.schema.fields) + STATUS_FIELDS)
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in out_schema.fields])

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                ok, length, md5, error, path, content = (
                    fetch_one(r[url], target, retries, timeout) if r[url] is not None
                    else (False, None, None, "no url", None, None))
                r.update(ok=ok, length=length, md5=md5, error=error, path=path, content=content)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return urls.mapInArrow(run, out_schema)


def _arrow(dt: T.DataType) -> pa.DataType:
    mapping = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string(),
               T.BooleanType(): pa.bool_(), T.BinaryType(): pa.binary(), T.DoubleType(): pa.float64(),
               T.ShortType(): pa.int16(), T.ByteType(): pa.int8(),
               T.TimestampNTZType(): pa.timestamp("us")}
    return mapping[dt]
