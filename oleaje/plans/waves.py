"""Loading survey waves as standardised person tables.

A wave loads when its source resolves (see :mod:`oleaje.plans.sources`). The
person rows are then the wave's delivered records with exact repeated
deliveries collapsed (same ``record_id``), occupation bytes decoded to text and
NaN incomes turned into NULL. Many waves load as one scan filtered on ``wave``
(pushed down to Parquet), never a union of per-wave scans.

Only the per-wave manifest (one row per wave) reaches the driver, to decide
which waves load and to raise on failure; person rows never do.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.functions.encoding import LEGACY_CUTOFF, transcode_legacy
from oleaje.plans.sources import resolve_wave_sources
from oleaje.profile import SurveyProfile
from oleaje.tables import Tables

PERSON_COLUMNS = ("record_id", "wave", "folio", "person_no", "region", "comuna", "zone", "sex",
                  "age", "education", "occupation", "income", "weight", "interview_ts", "loaded_at")


class WaveLoadError(RuntimeError):
    """A wave could not be loaded; ``wave`` and ``stage`` say where it failed."""

    def __init__(self, wave, stage, published: DataFrame | None = None):
        super().__init__(f"wave {wave} failed at stage {stage}")
        self.wave = wave
        self.stage = stage
        self.published = published


def standardise_records(records: DataFrame, cutoff: int = LEGACY_CUTOFF,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct deliveries with decoded occupation and NaN income as NULL.

    Repeated deliveries of a ``record_id`` are copies of the whole row, so
    ``distinct()`` over ``record_id, wave`` and the wanted ``columns`` (all
    person columns by default) drops them and lets the scan read only those.
    It plans as a hash aggregate with no buffer (``dropDuplicates`` on the key
    would keep first values of the text and byte columns, which forces a sort
    aggregate), and needs no new exchange on input already clustered by any
    of its columns.
    """
    keep = list(PERSON_COLUMNS) if columns is None else \
        ["record_id", "wave"] + [c for c in dict.fromkeys(columns) if c not in ("record_id", "wave")]
    return records.select(*keep).distinct().select(
        *[
            transcode_legacy(F.col("occupation"), F.col("wave"), cutoff).alias("occupation")
            if c == "occupation"
            else F.when(~F.isnan("income"), F.col("income")).alias("income")
            if c == "income"
            else F.col(c)
            for c in keep
        ]
    )


@dataclass
class LoadResult:
    """Rows of the loaded waves, and their per-wave status on demand."""

    records: DataFrame
    manifest_rows: list
    order: list

    def status(self) -> DataFrame:
        """One row per requested wave: ``wave, request_pos, state, stage, n_rows, n_cols``."""
        return _status(self.manifest_rows, self.records, self.order)


def _status(manifest_rows, records: DataFrame, order: Sequence[int]) -> DataFrame:
    spark = records.sparkSession
    by_wave = {r["wave"]: r for r in manifest_rows}
    counts = {r["wave"]: r["n"] for r in records.groupBy("wave").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for pos, wave in enumerate(order, start=1):
        r = by_wave.get(wave)
        if r is not None and r["state"] == "ok":
            rows.append((wave, pos, "ok", None, counts.get(wave, 0), len(records.columns)))
        else:
            stage = r["stage"] if r is not None else "page"
            rows.append((wave, pos, "failed", stage, None, None))
    schema = "wave int, request_pos int, state string, stage string, n_rows bigint, n_cols int"
    return spark.createDataFrame(rows, schema)


def _ordered_unique(waves: Iterable[int]) -> list[int]:
    seen, order = set(), []
    for w in waves:
        if w is not None and w not in seen:
            seen.add(w)
            order.append(int(w))
    return order


def _columns(records: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    if columns is None:
        return records
    keep = ["wave"] + [c for c in columns if c != "wave"]
    return records.select(*keep)


def load_waves(tables: Tables, waves: Iterable[int], strict: bool = False,
               profile: SurveyProfile = SurveyProfile(), cutoff: int = LEGACY_CUTOFF,
               publish_to: str | None = None, columns: Sequence[str] | None = None) -> LoadResult:
    """Load many waves as one table tagged by ``wave``; failed waves are skipped.

    ``columns`` keeps only those person columns (plus ``wave``); the projection
    reaches the Parquet scan.

    With ``strict``, waves are taken in list order up to the first failing one;
    those rows are written to ``publish_to`` (when given) and a
    :class:`WaveLoadError` naming the failing wave is raised, carrying them.
    """
    order = _ordered_unique(waves)
    manifest = resolve_wave_sources(tables, order, profile).select("wave", "state", "stage").collect()
    state = {r["wave"]: (r["state"], r["stage"]) for r in manifest}
    loadable, failure = [], None
    for w in order:
        ok = state.get(w, ("failed", "page"))[0] == "ok"
        if ok:
            loadable.append(w)
        elif strict:
            failure = (w, state.get(w, ("failed", "page"))[1])
            break
    records = _columns(standardise_records(tables.survey_records.filter(F.col("wave").isin(loadable)), cutoff, columns),
                       columns)
    if failure is not None:
        published = records
        if publish_to is not None:
            records.write.mode("errorifexists").parquet(publish_to)
            published = records.sparkSession.read.parquet(publish_to)
        raise WaveLoadError(failure[0], failure[1], published)
    return LoadResult(records, manifest, order)


def load_wave(tables: Tables, wave: int, profile: SurveyProfile = SurveyProfile(),
              cutoff: int = LEGACY_CUTOFF, manifest: list | None = None,
              columns: Sequence[str] | None = None) -> LoadResult:
    """Load one wave, or raise :class:`WaveLoadError` naming the failing stage.

    ``manifest`` may pass rows of :func:`resolve_wave_sources` already computed.
    """
    if manifest is None:
        manifest = resolve_wave_sources(tables, [wave], profile).select("wave", "state", "stage").collect()
    manifest = [m for m in manifest if m["wave"] == wave]
    row = manifest[0] if manifest else None
    if row is None or row["state"] != "ok":
        raise WaveLoadError(wave, row["stage"] if row is not None else "page")
    records = _columns(standardise_records(tables.survey_records.filter(F.col("wave") == wave), cutoff, columns),
                       columns)
    return LoadResult(records, manifest, [wave])
