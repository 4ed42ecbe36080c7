"""Column functions and operators on small hand-made rows, odd values included."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closepass.functions import columns as fn
from closepass.operators import clean, constraints, feed, keyed
from closepass.plans.batch import rows_to_load
from closepass.schemas import BATCH_TABLE, PROCESSED_BATCH
from closepass.sources.loads import LoadTable, load_name


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "text,value",
    [("-5", -5.0), ("1.2E7", 12_000_000.0), (" 7.5 ", 7.5), ("1.2.3", None), ("", None), (None, None),
     ("NaN", None), ("Infinity", None), ("1.5d", None), ("0x1p3", None), ("+.5", 0.5), ("5.", 5.0)],
)
def test_cast_double(spark, text, value):
    assert one(spark, fn.cast_double, text) == value


@pytest.mark.parametrize(
    "text,key,value",
    [("{kilometers=-5}", "kilometers", None), ("{kilometers=1.2E7}", "kilometers", 1.2),
     ("{kilometers=1.2.3}", "kilometers", None),
     ("{kilometers_per_second=3.5, kilometers=9}", "kilometers", 9.0),
     ("{kilometers_per_second=3.5}", "kilometers", None), ("{Kilometers=4}", "kilometers", None),
     ("{astronomical=0.119, lunar=46.44}", "astronomical", 0.119), (None, "kilometers", None),
     ("{kilometers=}", "kilometers", None)],
)
def test_extract_keyed_number(spark, text, key, value):
    assert one(spark, lambda c: fn.extract_keyed_number(c, key), text) == value


@pytest.mark.parametrize(
    "value,expected",
    [(1.0000005, "1.000001"), (-2.0000005, "-2.000001"), (17860588.5, "17860588.500000"), (1e9, None),
     (999999999.9999994, "999999999.999999"), (float("nan"), None), (None, None)],
)
def test_cast_decimal(spark, value, expected):
    got = one(spark, lambda c: fn.cast_decimal(c, 15, 6), value, "double")
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize("text,null_as,value", [("True", True, True), ("False", True, False), ("", True, True),
                                                 ("true", False, True), (None, False, False), ("yes", False, False)])
def test_cast_boolean(spark, text, null_as, value):
    assert one(spark, lambda c: fn.cast_boolean(c, null_as), text) is value


@pytest.mark.parametrize("text,value", [("2024-01-08", dt.date(2024, 1, 8)), ("2024-02-30", None),
                                        ("2024-1-8", None), ("", None), ("2024-01-08 ", None)])
def test_parse_date(spark, text, value):
    assert one(spark, fn.parse_date, text) == value


def test_lookback_range():
    assert fn.lookback_range("2024-03-03") == ("2024-02-25", "2024-03-03")
    assert fn.lookback_range("2025-01-03") == ("2024-12-27", "2025-01-03")
    with pytest.raises(ValueError):
        fn.lookback_range("2024-01-08", "2024-01-09")


def test_array_element_out_of_range(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    got = [r.e for r in df.select(fn.array_element("a", 1).alias("e"), fn.array_element("a", -1).alias("n")).collect()]
    assert got == [2, None, None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=2, max_size=8))
def test_descending_text_key_reverses_binary_order(spark_session_for_hypothesis, words):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame([(w,) for w in words], "w string")
    keyed_rows = df.select("w", fn.descending_text_key("w").alias("k")).collect()
    by_key = [r.w for r in sorted(keyed_rows, key=lambda r: r.k)]
    assert by_key == sorted(words, key=lambda s: s.encode("utf-8"), reverse=True)


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    return spark


def _processed(spark, rows):
    return spark.createDataFrame(rows, PROCESSED_BATCH)


def _row(id_, ref=None, name="n", mag=20.0, hz=None, kmax=0.1, kmin=0.05, full="2024-Jan-01 00:00",
         v=1.0, d=2.0, body="Earth", date="2024-01-01", sentry=None):
    return (id_, ref if ref is not None else id_, name, mag, hz, kmax, kmin, full, v, d, body, date, sentry)


def test_batch_cleaning_rules(spark):
    # Made-up rows: null, empty and zero-padded ids, a white-space id, missing measures.
    rows = [_row(None), _row(""), _row("1", ref=""), _row("007", v=None, d=float("nan"), kmax=None),
            _row(" ", hz=None)]
    out = clean.clean_batch_rows(_processed(spark, rows)).collect()
    assert [r.id for r in out] == ["007", " "]
    assert (out[0].velocity_kps, out[0].miss_distance_km, out[0].estimated_diameter_km_max) == (0.0, 0.0, 0.0)
    assert out[1].is_potentially_hazardous_asteroid is True and out[1].is_sentry_object is True
    again = clean.clean_batch_rows(clean.clean_batch_rows(_processed(spark, rows))).collect()
    assert again == out


def test_column_rules(spark):
    rows = [_row("a" * 21), _row("x", d=1e9), _row("y", mag=float("nan")), _row("z", name="é" * 255),
            _row(None, ref=None)]
    got = sorted((r.id, r.column_name, r.rule) for r in constraints.column_violations(_processed(spark, rows)).collect()
                 if r.id is not None) + sorted(
        (r.id, r.column_name, r.rule) for r in constraints.column_violations(_processed(spark, rows)).collect()
        if r.id is None)
    assert got == [("a" * 21, "id", "max_length"), ("a" * 21, "neo_reference_id", "max_length"),
                   ("x", "miss_distance_km", "range"), ("y", "absolute_magnitude_h", "range"),
                   (None, "id", "not_null"), (None, "neo_reference_id", "not_null")]


def _table_rows(spark, rows, created, batch):
    df = keyed.to_table_types(_processed(spark, rows))
    return df.withColumn("created_at", F.lit(created).cast("timestamp")).withColumn("batch_date", F.lit(batch)).select(
        *BATCH_TABLE.fieldNames())


def test_conflict_policies(spark, tmp_path):
    t0, t1 = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
    stored = _table_rows(spark, [_row("a1", name="old")], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "2024-01-08")
    new = _table_rows(spark, [_row("a1", name="new"), _row("A1", name="other")], None, "2024-01-15").drop("created_at")

    def merged(policy: str, times: int = 1):
        table = LoadTable(spark, f"{tmp_path}/{policy}-{times}", BATCH_TABLE)
        table.write(stored, load_name(t0, "2024-01-08"))
        for _ in range(times):
            table.write(rows_to_load(new, table, t1, policy), load_name(t1, "2024-01-15"))
        return {r.id: r for r in table.read().collect()}

    upd, ign = merged("update"), merged("ignore")
    assert upd["a1"].name == "new" and upd["a1"].created_at == dt.datetime(2024, 1, 1)
    assert upd["a1"].batch_date == "2024-01-15" and upd["A1"].created_at == dt.datetime(2024, 2, 1)
    assert ign["a1"].name == "old" and ign["a1"].batch_date == "2024-01-08" and "A1" in ign
    assert merged("update", 2) == upd and merged("ignore", 2) == ign
    with pytest.raises(ValueError, match="primary key"):
        merged("error")
    kv = constraints.key_violations(new, stored).collect()
    assert [(r.id, r.reason) for r in kv] == [("a1", "exists_in_table")]


def test_pick_per_key_preference(spark):
    rows = [_row("1", date="2024-01-01", d=9.0), _row("1", date="2024-01-02", d=1.0, name="b"),
            _row("1", date="2024-01-02", d=1.0, name="a"), _row("1", date="2024-01-02", d=1.0, name=None),
            _row("2", v=None, d=3.0), _row("2", v=0.5, d=3.0)]
    picked = {r.id: r for r in keyed.pick_per_key(_processed(spark, rows), "id", keyed.BATCH_ROW_PREFERENCE).collect()}
    assert picked["1"].name == "a" and picked["2"].velocity_kps == 0.5


def test_envelope_status(spark):
    # Made-up response bodies: a usable one, an error body, HTML, truncated JSON, empty text, a JSON array.
    bodies = ['{"near_earth_objects": {"2024-01-01": []}}', '{"code": 503}', "<html></html>",
              '{"near_earth_objects": {"2024-01-01": [', "", "[1, 2]", '{"near_earth_objects": [1]}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.s for r in df.select(feed.envelope_status(F.col("body")).alias("s")).collect()]
    assert got == ["ok", "missing_feed_key", "not_json", "not_json", "not_json", "missing_feed_key",
                   "missing_feed_key"]


def test_flatten_empty_map_and_day(spark):
    bodies = [(1, '{"near_earth_objects": {}}'), (2, '{"near_earth_objects": {"2024-01-01": []}}'),
              (3, '{"near_earth_objects": {"2024-01-02": [{"id": 42, "name": "x"}, {"id": "007"}]}}')]
    pages = spark.createDataFrame(bodies, "page_id long, body string")
    out = feed.flatten_feed(feed.decode_envelopes(pages)).select("page_id", "date", "record_index", "id").collect()
    assert [tuple(r) for r in out] == [(3, "2024-01-02", 0, "42"), (3, "2024-01-02", 1, "007")]
    assert feed.flatten_feed(feed.decode_envelopes(pages)).columns[:4] == ["page_id", "date", "record_index", "id"]
