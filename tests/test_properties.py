"""Properties: results do not depend on partitioning, cleaning is idempotent, flattening keeps every record."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closepass.operators import clean, extract, feed, keyed
from conftest import rows_of


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partitioning_does_not_change_the_batch(spark, sf001, parts):
    recs = spark.read.parquet(f"{sf001}/neo_records.parquet")
    base = keyed.pick_per_key(
        keyed.to_table_types(clean.clean_batch_rows(extract.to_processed(recs, extra=["batch_date"]), True)),
        "id", keyed.LATEST_ROW_PREFERENCE,
    )
    spread = keyed.pick_per_key(
        keyed.to_table_types(clean.clean_batch_rows(
            extract.to_processed(recs.repartition(parts), extra=["batch_date"]), True)),
        "id", keyed.LATEST_ROW_PREFERENCE,
    )
    assert sorted(rows_of(base), key=str) == sorted(rows_of(spread), key=str)


def test_cleaning_is_idempotent(spark, sf001):
    rows = extract.to_processed(spark.read.parquet(f"{sf001}/neo_records.parquet"))
    once = clean.clean_batch_rows(rows)
    assert sorted(rows_of(clean.clean_batch_rows(once)), key=str) == sorted(rows_of(once), key=str)
    wide = clean.fill_wide_defaults(extract.to_wide(spark.read.parquet(f"{sf001}/neo_records.parquet")))
    assert sorted(rows_of(clean.fill_wide_defaults(wide)), key=str) == sorted(rows_of(wide), key=str)


# Made-up feed bodies for the test: random days with random numbers of records.
days = st.dictionaries(
    st.dates().map(lambda d: d.isoformat()),
    st.lists(st.fixed_dictionaries({"id": st.integers(0, 10**8).map(str)}), max_size=4),
    max_size=5,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(days, min_size=1, max_size=4))
def test_flattening_keeps_every_listed_record(spark_for_properties, envelopes):
    spark = spark_for_properties
    pages = spark.createDataFrame(
        [(i, json.dumps({"near_earth_objects": e})) for i, e in enumerate(envelopes)], "page_id long, body string"
    )
    flat = feed.flatten_feed(feed.decode_envelopes(pages))
    assert flat.count() == sum(len(v) for e in envelopes for v in e.values())


@pytest.fixture(scope="module")
def spark_for_properties(spark):
    return spark
