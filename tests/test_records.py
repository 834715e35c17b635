"""Person-row jobs checked against plain Python over the same rows."""

import math

from pyspark.sql import functions as F

from oleaje import jobs
from oleaje.tables import read_table


def _decode(raw, wave, cutoff=2013):
    if raw is None:
        return None
    raw = bytes(raw)
    if wave < cutoff:
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return raw.decode("latin-1")
    return raw.decode("utf-8", errors="ignore")


def test_transcode_legacy_matches_python_decoding(spark, sf001):
    got = {r.record_id: r.occupation for r in jobs.transcode_legacy(spark, sf001).collect()}
    raw = read_table(spark, sf001, "survey_records").select("record_id", "wave", "occupation").collect()
    want = {r.record_id: _decode(r.occupation, r.wave) for r in raw}
    assert got == want


def test_export_types_match_python_rules(spark, sf001):
    out = jobs.to_export_types(spark, sf001)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    records = read_table(spark, sf001, "survey_records")
    for name, dt in records.dtypes:
        if dt in ("int", "bigint"):
            lo, hi = records.agg(F.min(name), F.max(name)).collect()[0]
            expected = "int" if -2147483647 <= lo and hi <= 2147483620 else "double"
            assert types[name] == expected, name
    assert types["interview_ts"] == "string" and types["income"] == "double"
    rows = {r.record_id: r for r in out.collect()}
    for r in records.dropDuplicates(["record_id"]).collect():
        o = rows[float(r.record_id)]
        assert o.interview_ts == r.interview_ts.strftime("%Y-%m-%d %H:%M:%S")
        if r.income is None or math.isnan(r.income):
            assert o.income is None
        else:
            assert o.income == r.income


def test_compaction_keeps_every_value(spark, sf001):
    plan = {r.column: r.to_type for r in jobs.compact_types(spark, sf001).collect()}
    records = read_table(spark, sf001, "survey_records")
    assert plan["record_id"] == "bigint" and plan["wave"] == "smallint"
    casted = records.select(*[F.when(~F.isnan(c) if t == "double" else F.lit(True), F.col(c)).cast(plan[c]).alias(c)
                              for c, t in records.dtypes if c in plan])
    original = records.select(*[F.when(~F.isnan(c) if t == "double" else F.lit(True), F.col(c)).alias(c)
                                for c, t in records.dtypes if c in plan])
    assert casted.exceptAll(original).count() == 0
