"""File loading by suffix, and collection reads with and without a schema."""

import json

import pytest

from martflow.functions.schemas import PRODUCT_SCHEMA
from martflow.sources.files import load_file, load_files
from martflow.streaming.landing import read_collection


def test_load_json_array_and_csv(spark, tmp_path):
    # Rows made up for the test: a pretty-printed array, a null, and text that looks like NULL.
    rows = [{"receipt": "a-7", "till": 2, "paid": 0.5}, {"receipt": None, "till": 9, "paid": 12.25},
            {"receipt": "b\n8", "till": 2, "paid": 3.0}]
    (tmp_path / "t.json").write_text(json.dumps(rows, indent=2))
    (tmp_path / "s.csv").write_text("shop,area\n1,NA\n2,\n")
    tx = load_file(spark, str(tmp_path / "t.json"))
    assert dict(tx.dtypes) == {"receipt": "string", "till": "bigint", "paid": "double"}
    assert tx.count() == 3
    stores = load_file(spark, str(tmp_path / "s.csv"))
    assert dict(stores.dtypes) == {"shop": "string", "area": "string"}
    assert [r.area for r in stores.orderBy("shop").collect()] == ["NA", None]
    with pytest.raises(ValueError):
        load_file(spark, str(tmp_path / "x.parquet"))


def test_collection_reads(spark, small_dir):
    declared = read_collection(spark, f"{small_dir}/product_docs.parquet", PRODUCT_SCHEMA)
    assert declared.columns == PRODUCT_SCHEMA.fieldNames()
    inferred = read_collection(spark, f"{small_dir}/product_docs.parquet")
    assert "_source" in inferred.columns


def test_files_of_a_drop_load_whatever_others_are(spark, tmp_path):
    # A made-up drop: quoted commas, quotes and line breaks, text that looks like NULL, absent fields.
    (tmp_path / "a.CSV").write_text('shop,note\n1,"x, ""y""\nz"\nNA, é \n')
    (tmp_path / "b.json").write_text('[{"id": 1},\n {"id": null, "tag": "NA"}]')
    (tmp_path / "c.txt").write_text("no table")
    (tmp_path / "d.json").write_text("[]")
    names = ["a.CSV", "c.txt", "b.json", "d.json"]
    report = load_files(spark, [f"{tmp_path}/{n}" for n in names], f"{tmp_path}/tables").collect()
    assert [tuple(r) for r in report] == [("a.CSV", "loaded", 2), ("c.txt", "rejected", None),
                                          ("b.json", "loaded", 2), ("d.json", "loaded", 0)]
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/tables/a.CSV").collect()} == {
        ("1", 'x, "y"\nz'), ("NA", " é ")}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/tables/b.json").collect()} == {(1, None), (None, "NA")}


def test_json_collection_is_inferred_from_a_sample(spark, tmp_path):
    spark.range(3000).selectExpr("to_json(struct(id, id % 7 AS shelf)) AS value").write.text(f"{tmp_path}/docs")
    found = read_collection(spark, f"{tmp_path}/docs", fmt="json", sample_size=100)
    assert dict(found.dtypes) == {"id": "bigint", "shelf": "bigint"}
    assert found.count() == 3000
