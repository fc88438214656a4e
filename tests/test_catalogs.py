"""Catalogue updates as a stream, and stored cuts of the catalogue that are replaced."""

from __future__ import annotations

import datetime

import pytest

from larder.operators import catalogs
from larder.sources import layers
from larder.streaming import catalog_updates as updates
from tests import fixtures

SCHEMA = (
    "code string, brands string, product_name array<struct<lang:string,text:string>>, "
    "nutriscore_score int, created_t timestamp_ntz, last_modified_t timestamp_ntz"
)


def _record(code, brand, day, score=1, modified=True):
    at = datetime.datetime(2024, 1, day)
    name = [{"lang": "fr", "text": "Thé"}, {"lang": "main", "text": f"{brand} tea"}]
    return code, brand, name, score, at, at if modified else None


def _shown(spark, root):
    rows = updates.current_catalog(spark, root).collect()
    assert len({r["code"] for r in rows}) == len(rows)
    return {r["code"]: (r["brands"], r["edited_t"].day, r["from_update"]) for r in rows}


def test_late_repeated_and_redelivered_updates_change_nothing(spark, tmp_path):
    root, inbox, taken = (str(tmp_path / n) for n in ("store", "inbox", "taken"))

    def deliver(*rows, checkpoint=taken):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        updates.take_updates(stream, root, checkpoint)

    start = [_record("1", "old", 5), _record("1", "older", 3), _record("2", "kept", 5), _record(None, "x", 9), _record("", "x", 9)]
    updates.store_catalog(spark.createDataFrame(start, SCHEMA), root)
    assert _shown(spark, root) == {"1": ("old", 5, False), "2": ("kept", 5, False)}
    deliver(_record("1", "new", 7), _record("3", "added", 2, modified=False))
    expected = {"1": ("new", 7, True), "2": ("kept", 5, False), "3": ("added", 2, True)}
    assert _shown(spark, root) == expected
    deliver(_record("1", "late", 6), _record("1", "new", 7), _record("2", "late", 1))
    assert _shown(spark, root) == expected
    updates.fold_updates(spark, root)
    assert _shown(spark, root) == expected
    # Another consumer starts from the beginning and delivers everything a second time.
    deliver(_record("2", "same day", 5), checkpoint=f"{taken}-again")
    expected["2"] = ("same day", 5, True)
    assert _shown(spark, root) == expected


def test_a_country_that_no_longer_occurs_is_gone(spark, store):
    products = fixtures.products(spark)
    countries = "array('en:canada', 'en:canada', '', 'en:a/b=c', NULL)"
    catalogs.store_country_catalogs(products.selectExpr("* EXCEPT (countries_tags)", f"{countries} AS countries_tags"), store)
    sizes = catalogs.country_sizes(catalogs.read_country_catalogs(spark, store)).collect()
    assert {tuple(r) for r in sizes} == {(c, 16, 13, 6, 3) for c in ("en:canada", "", "en:a/b=c")}
    assert catalogs.country_catalog(spark, store, "en:a/b=c").count() == 16
    catalogs.store_country_catalogs(products.limit(3), store)
    assert {r["country"] for r in catalogs.read_country_catalogs(spark, store).collect()} == {"en:canada"}


def test_quarantine_replaces_that_of_an_earlier_run(spark, store):
    products = fixtures.products(spark)
    reasons = [r["reason"] for r in catalogs.store_quarantine(products, store).collect()]
    assert sorted(reasons) == ["no code", "no main name", "no main name", "no names"]
    assert catalogs.store_quarantine(products.where("code = '007'"), store).count() == 1
    assert layers.read_table(spark, store, layers.STAGING, catalogs.QUARANTINE_TABLE).count() == 1


def _staged(spark, sets):
    rows = [(key, "b", [f"en:{i}" for i in items]) for key, items in sets.items()]
    return spark.createDataFrame(
        rows, "logical_product_key string, barcode string, ingredients_original_tags array<string>"
    )
