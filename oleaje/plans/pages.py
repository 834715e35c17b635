"""Publication page URL of each requested wave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.profile import PANDEMIC_WAVE, SurveyProfile


def wave_page_url(wave, profile: SurveyProfile = SurveyProfile()):
    """URL column: the wave's override, else the yearly pattern of the profile."""
    base = profile.base.rstrip("/")
    default = (
        F.when(wave == PANDEMIC_WAVE, F.lit(f"{base}/encuesta-{profile.stem}-en-pandemia-{PANDEMIC_WAVE}"))
        .otherwise(F.concat(F.lit(f"{base}/encuesta-{profile.stem}-"), F.lpad(wave.cast("string"), 4, "0")))
    )
    if not profile.overrides:
        return default
    overrides = F.create_map(*[x for w, url in sorted(profile.overrides.items())
                               for x in (F.lit(int(w)), F.lit(url))])
    return F.coalesce(F.try_element_at(overrides, wave), default)


def wave_pages(requests: DataFrame, profile: SurveyProfile = SurveyProfile()) -> DataFrame:
    """``wave, url`` for every distinct non-null wave requested, known or not."""
    waves = requests.select("wave").filter(F.col("wave").isNotNull()).distinct()
    return waves.select("wave", wave_page_url(F.col("wave"), profile).alias("url"))


# Reference SQL (DuckDB) of wave_pages with the default profile and no overrides.
WAVE_PAGES_SQL = """
SELECT DISTINCT wave,
       CASE WHEN wave = 2020 THEN 'https://datos.obs-social.example/encuesta-enhog-en-pandemia-2020'
            ELSE 'https://datos.obs-social.example/encuesta-enhog-' || lpad(CAST(wave AS VARCHAR), 4, '0') END AS url
FROM wave_requests WHERE wave IS NOT NULL
"""
