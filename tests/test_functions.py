"""Scalar functions: URLs, folding, search, decoding, storage types."""

import math
import unicodedata

from hypothesis import given, settings, strategies as st

from oleaje.functions.encoding import transcode_legacy
from oleaje.functions.text import fold_text, fold_text_value
from oleaje.operators import catalog, storage

BASE = "https://datos.obs-social.example"


FOLD_CASES = [("Región", "region"), ("Educación", "educacion"), ("SALUD", "salud"), ("AÑO", "ano"),
              ("Straße", "straße"), ("é", "e"), ("œuvre", "œuvre"), ("", ""), (None, None)]


def test_fold_cases(spark):
    df = spark.createDataFrame(FOLD_CASES, "t string, want string")
    for r in df.select(fold_text("t").alias("got"), "want").collect():
        assert r.got == r.want


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_folding_twice_equals_once(text):
    once = fold_text_value(text)
    assert fold_text_value(once) == once
    assert not any(unicodedata.category(c) == "Mn" for c in unicodedata.normalize("NFD", once))


def _catalogue(spark):
    rows = [(2020, 0, "a", "Región", "byte", None, "%8.0g"),
            (2022, 0, "region", "Región", "byte", "region", "%8.0g"),
            (2022, 1, "edad", None, "int", None, "%8.0g"),
            (2022, 2, "x(1)", "Año (1)", "byte", None, "%8.0g"),
            (2022, 3, "y9", "ÑANDÚ 9", "byte", None, "%8.0g"),
            (2022, 3, "y9", "ÑANDÚ 9", "byte", None, "%8.0g")]
    return spark.createDataFrame(rows, "wave int, ordinal int, variable string, label string, "
                                       "storage_type string, label_set string, display_format string")


def test_search_defaults_to_latest_wave_and_ignores_case_and_accents(spark):
    v = _catalogue(spark)
    got = sorted((r.wave, r.ordinal, r.label) for r in catalog.search_variables(v, "REGION").collect())
    assert got == [(2022, 0, "Región")]
    assert catalog.search_variables(v, "región").count() == 1
    assert catalog.search_variables(v, "").count() == 4
    assert [r.label for r in catalog.search_variables(v, "", [2022]).filter("ordinal = 1").collect()] == [""]


def test_regex_search_invalid_pattern_is_literal_and_classes_keep_meaning(spark):
    v = _catalogue(spark)
    assert sorted(r.ordinal for r in catalog.search_variables_regex(spark, v, "(").collect()) == [2]
    # \D+ means non-digits only: "edad", "region" (names), none with digits.
    got = sorted(r.ordinal for r in catalog.search_variables_regex(spark, v, r"^\D+$").collect())
    assert got == [0, 1]
    assert sorted(r.ordinal for r in catalog.search_variables_regex(spark, v, "nandu").collect()) == [3]


def test_codebook_shared_set_and_unknown_variable(spark):
    v = spark.createDataFrame([(2022, 0, "a", "A", "byte", "s", "%8.0g"), (2022, 1, "b", "B", "byte", "s", "%8.0g"),
                               (2022, 2, "c", "C", "byte", None, "%8.0g")],
                              "wave int, ordinal int, variable string, label string, storage_type string, "
                              "label_set string, display_format string")
    labels = spark.createDataFrame([(2022, "s", 1, "Norte"), (2022, "s", 2, "Sur"), (2022, "s", 2, "Sur2")],
                                   "wave int, label_set string, code bigint, label string")
    got = sorted(tuple(r) for r in catalog.codebook(v, labels).collect())
    assert got == [(2022, "a", "s", 1, "Norte"), (2022, "a", "s", 2, "Sur"), (2022, "a", "s", 2, "Sur2"),
                   (2022, "b", "s", 1, "Norte"), (2022, "b", "s", 2, "Sur"), (2022, "b", "s", 2, "Sur2")]
    assert catalog.codebook(v, labels, "c").count() == 0
    assert catalog.codebook(v, labels, "A").count() == 0


def test_transcode_cases(spark):
    df = spark.createDataFrame([(2011, bytes.fromhex("52656769F36E")), (2011, "Región".encode()),
                                (2013, b"ok\xff!"), (2013, None)], "wave int, raw binary")
    got = [r.t for r in df.select(transcode_legacy("raw", "wave").alias("t")).collect()]
    assert got == ["Región", "Región", "ok!", None]


def test_compaction_cases(spark):
    df = spark.createDataFrame([(100, 101, 32741, 1.5, None, 3.0, float("nan")),
                                (-5, 0, 0, 0.0, None, 4.0, 1.0)],
                               "a int, b int, c int, d double, e int, f double, g double")
    plan = {r.column: r.to_type for r in storage.compact_types(df).collect()}
    assert plan == {"a": "tinyint", "b": "smallint", "c": "int", "d": "double", "e": "tinyint",
                    "f": "tinyint", "g": "tinyint"}
    narrowed = storage.apply_compaction(df, storage.compact_types(df).collect())
    assert [tuple(r) for r in narrowed.collect()] == [(100, 101, 32741, 1.5, None, 3, None), (-5, 0, 0, 0.0, None, 4, 1)]


def test_export_type_cases(spark):
    df = spark.createDataFrame([(float("nan"), 3_000_000_000, True, 1, "x"), (1.0, 1, False, 2, None)],
                               "a double, b bigint, c boolean, d int, e string")
    out = storage.to_export_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "double", "string", "int", "string"]
    rows = out.collect()
    assert rows[0].a is None and rows[0].b == 3e9 and rows[0].c == "true" and math.isclose(rows[1].a, 1.0)


def test_codebook_prefers_attached_set_unless_asked_for_the_named_one(spark):
    v = spark.createDataFrame([(2022, 0, "a", "A", "byte", "b", "%8.0g")],
                              "wave int, ordinal int, variable string, label string, storage_type string, "
                              "label_set string, display_format string")
    labels = spark.createDataFrame([(2022, "b", 1, "from b"), (2022, "a", 1, "from a")],
                                   "wave int, label_set string, code bigint, label string")
    assert [r.label for r in catalog.codebook(v, labels).collect()] == ["from b"]
    assert [r.label for r in catalog.codebook(v, labels, prefer="name").collect()] == ["from a"]
