"""Feed-response jobs against a brute-force reading of every body with Python's json module."""

import json
import os
import re

import pytest

from pyspark.sql import functions as F

from closepass.operators import feed
from closepass.plans import feed_jobs as fj
from conftest import assert_same_rows, duck, rows_of


def _status(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "not_json", None
    if isinstance(doc, dict) and isinstance(doc.get("near_earth_objects"), dict):
        return "ok", doc
    return "missing_feed_key", doc


def _pages(tables_dir):
    return duck(tables_dir).execute(
        "SELECT page_id, request_start, request_end, http_status, fetched_at, body FROM feed_pages"
    ).fetchall()


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_validate_envelope(spark, tables):
    want = sorted((p[0], p[3], _status(p[5])[0]) for p in _pages(tables))
    got = sorted(rows_of(fj.validate_envelope(spark, tables)))
    assert got == want


def test_flatten_feed(spark, tables):
    want = []
    for p in _pages(tables):
        st, doc = _status(p[5])
        if st != "ok":
            continue
        for date, recs in doc["near_earth_objects"].items():
            for i, r in enumerate(recs or []):
                r = r or {}
                want.append((p[0], date, i, _text(r.get("id")), _text(r.get("neo_reference_id")), r.get("name")))
    got = rows_of(fj.flatten_feed(spark, tables))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_feed_check(spark, tables):
    want = []
    for p in _pages(tables):
        st, doc = _status(p[5])
        if st == "ok":
            neo = doc["near_earth_objects"]
            n = sum(len(v or []) for v in neo.values())
            want.append((p[0], len(neo), n, n == 0))
    assert sorted(rows_of(fj.empty_feed_check(spark, tables))) == sorted(want)


def test_latest_responses(spark, tables):
    groups = {}
    for p in _pages(tables):
        g = groups.setdefault((p[1], p[2]), {"n": 0, "ok": []})
        g["n"] += 1
        if _status(p[5])[0] == "ok":
            g["ok"].append((p[4], p[0]))
    want = []
    for (s, e), g in groups.items():
        if g["ok"]:
            best = max(g["ok"])
            want.append((s, e, best[1], best[0].replace(tzinfo=None), g["n"], len(g["ok"])))
    got = rows_of(fj.latest_responses(spark, tables))
    assert sorted(got) == sorted(want)


def _lookup(rec, path):
    v = rec
    for k in path.split("."):
        if not isinstance(v, dict) or k not in v:
            return None
        v = v[k]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def test_nested_lookup(spark, tables):
    want = []
    for p in _pages(tables):
        st, doc = _status(p[5])
        if st != "ok":
            continue
        for date, recs in doc["near_earth_objects"].items():
            for i, r in enumerate(recs or []):
                want.append((p[0], date, i, _lookup(r, fj.DEFAULT_KEY_PATH)))
    got = rows_of(fj.nested_lookup(spark, tables))
    assert sorted(got, key=str) == sorted(want, key=str)


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "struct"
    return "array"


def test_infer_record_schema(spark, tables):
    seen, kinds = {}, {}
    for p in _pages(tables):
        st, doc = _status(p[5])
        if st != "ok":
            continue
        for recs in doc["near_earth_objects"].values():
            for r in recs or []:
                if not isinstance(r, dict):
                    continue
                for k, v in r.items():
                    seen[k] = seen.get(k, 0) + 1
                    if _kind(v):
                        kinds.setdefault(k, set()).add(_kind(v))
    want = []
    for k, n in seen.items():
        ks = kinds.get(k, set())
        if ks == {"bigint", "double"}:
            t = "double"
        elif len(ks) == 1:
            t = next(iter(ks))
        else:
            t = "string"
        want.append((k, t, n))
    got = rows_of(fj.infer_record_schema(spark, tables))
    assert sorted(got) == sorted(want)


def test_decode_feed_records_keeps_number_text_and_lists(spark, tables):
    got = {(r.page_id, r.date, r.record_index): r for r in fj.decode_feed_records(spark, tables).collect()}
    checked = 0
    for p in _pages(tables):
        st, doc = _status(p[5])
        if st != "ok":
            continue
        for date, recs in doc["near_earth_objects"].items():
            for i, r in enumerate(recs or []):
                row = got[(p[0], date, i)]
                assert row.id == _text(r.get("id"))
                ca = r.get("close_approach_data")
                if ca is None:
                    assert row.ca_kps is None
                else:
                    assert row.ca_kps == [
                        ((a or {}).get("relative_velocity") or {}).get("kilometers_per_second") for a in ca
                    ]
                checked += 1
    assert checked == len(got)


def test_strict_mode_names_the_status(spark, tables):
    statuses = {_status(p[5])[0] for p in _pages(tables)}
    if statuses == {"ok"}:
        pytest.skip("every page is usable")
    with pytest.raises(Exception, match=r"page \d+ is (not_json|missing_feed_key)"):
        fj.validate_envelope(spark, tables, strict=True).collect()


def test_number_ids_become_digits():
    assert re.fullmatch(r"\d+", _text(2719047))


CASES = [
    (fj.validate_envelope, fj.VALIDATE_ENVELOPE_SQL),
    (fj.latest_responses, fj.LATEST_RESPONSES_SQL),
    (fj.empty_feed_check, fj.EMPTY_FEED_CHECK_SQL),
    (fj.flatten_feed, fj.FLATTEN_FEED_SQL),
    (fj.nested_lookup, fj.NESTED_LOOKUP_SQL),
    (fj.infer_record_schema, fj.INFER_RECORD_SCHEMA_SQL),
    (fj.decode_feed_records, fj.DECODE_FEED_RECORDS_SQL),
    (fj.fetch_gaps, fj.FETCH_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_sql(spark, job, sql, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    assert_same_rows(job(spark, tables), sql, tables)


def test_only_one_complete_json_value_with_a_feed_object_is_ok(spark):
    """Bodies made up for the test."""
    feed_of = '{"near_earth_objects":%s}'
    bodies = {
        feed_of % "{}": "ok",
        feed_of % "{}" + " trailing": "not_json",
        feed_of % "{}" + "}": "not_json",
        "{'near_earth_objects':{}}": "not_json",
        "1],[2": "not_json",
        "": "not_json",
        feed_of % '"{x"': "missing_feed_key",
        feed_of % "[]": "missing_feed_key",
        "[1,2]": "missing_feed_key",
        "null": "missing_feed_key",
    }
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.status for r in pages.select("body", feed.envelope_status(F.col("body")).alias("status")).collect()}
    assert got == bodies


def test_number_types_and_quoted_numbers(spark, tmp_path):
    """A response made up for the test: whole numbers with a fraction part, and a number in quotes."""
    body = '{"near_earth_objects":{"2024-01-01":[{"id":"1","h":20.0,"n":3,"deep":{"x":1.5,"t":"2"}},{"id":"2","h":19,"n":4}]}}'
    pages = spark.createDataFrame([(1, 200, body)], "page_id long, http_status int, body string")
    pages.write.parquet(str(tmp_path / "feed_pages.parquet"))
    types = {r.column_name: r.data_type for r in fj.infer_record_schema(spark, str(tmp_path)).collect()}
    assert types == {"id": "string", "h": "double", "n": "bigint", "deep": "struct"}
    for path, want in {"id": [None, None], "h": [20.0, 19.0], "deep.x": [1.5, None], "deep.t": [None, None], "id.x": [None, None]}.items():
        rows = fj.nested_lookup(spark, str(tmp_path), path).orderBy("record_index").collect()
        assert [r.value for r in rows] == want, path


def test_feed_fetch_lands_every_date_from_its_newest_page(spark, tables):
    newest = {}
    for p in _pages(tables):
        st, doc = _status(p[5])
        for date, recs in doc["near_earth_objects"].items() if st == "ok" else ():
            if isinstance(recs, list):
                newest[date] = max(newest.get(date, ()), (len(recs) > 0, p[4], p[0], len(recs)))
    got = fj.feed_fetch(spark, tables).select("date", "page_id", F.size("records")).collect()
    assert sorted(map(tuple, got)) == sorted((date, page[2], page[3]) for date, page in newest.items())
