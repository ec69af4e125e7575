"""File discovery, inventory, manifest check and the strict bronze CSV load.

File contents here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators.conform import type_bronze
from starmart.sources import bronze, csv_pieces, files
from starmart.sources.catalog import Layers
from starmart.specs import ENTITIES


def _tree(spec: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="extracts-")
    for rel, data in spec.items():
        path = os.path.join(root, rel)
        if data is None:
            os.makedirs(path, exist_ok=True)
            continue
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return root


def test_discovery_is_recursive_and_case_sensitive(spark):
    root = _tree({"raw/a/a.csv": b"1\n", "raw/b/deep/b.csv": b"2\n", "raw/c.CSV": b"3\n", "raw/notes.txt": b"x",
                  "raw/zero.csv": b"", "raw/empty_dir": None})
    out = sorted(tuple(r) for r in files.discover_csv_files(spark, root).collect())
    assert out == [("raw/a/a.csv", "a.csv"), ("raw/b/deep/b.csv", "b.csv"), ("raw/zero.csv", "zero.csv")]


def test_discovery_fails_without_csv(spark):
    root = _tree({"raw/notes.txt": b"x"})
    with pytest.raises(files.MissingFilesError, match=root.rstrip("/").split("/")[-1]):
        files.discover_csv_files(spark, root)


def test_inventory_fingerprints(spark):
    data = b'1,"two\nlines"\n'
    root = _tree({"raw/a.csv": data, "raw/sub/empty.csv": b"", "raw/x.bin": bytes(range(256))})
    out = {r.relative_path: r for r in files.file_inventory(spark, root).collect()}
    assert set(out) == {"raw/a.csv", "raw/sub/empty.csv", "raw/x.bin"}
    assert out["raw/a.csv"].fingerprint == hashlib.md5(data).hexdigest()
    assert out["raw/x.bin"].fingerprint == hashlib.md5(bytes(range(256))).hexdigest()
    assert out["raw/sub/empty.csv"].fingerprint == "d41d8cd98f00b204e9800998ecf8427e"
    assert out["raw/a.csv"].size_bytes == len(data) and out["raw/a.csv"].modified is not None


def test_manifest_statuses_and_strict_failure(spark):
    root = _tree({"raw/a/a.csv": b"1\n", "raw/b/b.csv": b"", "raw/c/c.csv": None, "raw/extra.csv": b"9\n"})
    manifest = ["raw/a/a.csv", "raw/b/b.csv", "raw/c/c.csv", "raw/d/d.csv", "raw/a/a.csv", "RAW/a/a.csv"]
    report = dict(tuple(r) for r in files.manifest_check(spark, root, manifest, strict=False).collect())
    assert report == {"raw/a/a.csv": "found", "raw/b/b.csv": "empty", "raw/c/c.csv": "missing",
                      "raw/d/d.csv": "missing", "RAW/a/a.csv": "missing"}
    with pytest.raises(files.MissingFilesError) as err:
        files.manifest_check(spark, root, manifest)
    for name in ("raw/b/b.csv", "raw/c/c.csv", "raw/d/d.csv"):
        assert name in str(err.value)


def test_strict_csv_keeps_quotes_newlines_and_empty_strings(spark):
    root = _tree({"raw/product_category/product_category.csv":
                  b'1,"Bikes, ""road""\nand more",G1,2020-01-01 00:00:00.000000\n2,,G2,\n3,"",G3,2021-05-06 07:08:09.123456\n'})
    df = bronze.read_extract(spark, f"{root}/raw/product_category", ENTITIES["product_category"])
    rows = {r.ProductCategoryID: r for r in df.collect()}
    assert rows["1"].Name == 'Bikes, "road"\nand more'
    assert rows["2"].Name is None and rows["2"].ModifiedDate is None
    assert rows["3"].Name == ""
    assert all(r._source_file.endswith("product_category.csv") for r in rows.values())
    typed = type_bronze(ENTITIES["product_category"], df.drop("_source_file"))
    assert dict(typed.dtypes)["ModifiedDate"] == "timestamp_ntz"


def test_field_count_mismatch_fails_the_load_before_writing(spark):
    root = _tree({"raw/product_category/product_category.csv": b"1,Bikes,G1\n"})
    layers = Layers(bronze="bronze_field_count")
    with pytest.raises(bronze.ExtractFormatError, match="product_category.csv.*4 declared fields"):
        bronze.bronze_load(spark, root, layers, entities=["product_category"])
    assert not spark.catalog.databaseExists(layers.bronze)


def test_empty_extract_fails_before_writing(spark):
    root = _tree({"raw/product_category/product_category.csv": b"",
                  "raw/sales_person/sales_person.csv": b"1,,,,,,,g,2020-01-01 00:00:00\n"})
    layers = Layers(bronze="bronze_empty")
    with pytest.raises(bronze.EmptyExtractError, match="product_category"):
        bronze.bronze_load(spark, root, layers, entities=["sales_person", "product_category"])
    assert not spark.catalog.databaseExists(layers.bronze)


def test_csv_round_trip_through_bronze_equals_table(spark, data_dir, scratch):
    src = spark.read.parquet(os.path.join(data_dir, "odd", "product.parquet"))
    root = os.path.join(scratch, "roundtrip")
    (src.coalesce(1).write.mode("overwrite")
     .options(header="false", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(f"{root}/raw/product"))
    layers = Layers(bronze="bronze_roundtrip")
    counts = dict(tuple(r) for r in bronze.bronze_load(spark, root, layers, entities=["product"]).collect())
    assert counts == {"product": src.count()}
    back = type_bronze(ENTITIES["product"], spark.table("bronze_roundtrip.product").drop("_source_file", "_ingested_at"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert spark.table("bronze_roundtrip.product").where(F.col("_ingested_at").isNull()).count() == 0


def test_validate_extract(spark):
    root = _tree({"raw/a.csv": b"1\n", "raw/empty.csv": b"", "raw/dir": None})
    assert files.validate_extract(spark, f"{root}/raw/a.csv") == 2
    for bad, reason in (("raw/empty.csv", "empty"), ("raw/dir", "not a file"), ("raw/none.csv", "not found")):
        with pytest.raises(files.MissingFilesError, match=reason):
            files.validate_extract(spark, f"{root}/{bad}")


def test_extra_fields_fail_the_strict_scan(spark):
    root = _tree({"raw/product_category/product_category.csv": b"1,Bikes,G1,2020-01-01 00:00:00,surplus\n"})
    with pytest.raises(Exception, match="product_category.csv"):
        bronze.read_extract(spark, f"{root}/raw/product_category", ENTITIES["product_category"]).collect()


def test_typing_cleans_numbers_and_timestamps(spark):
    # Made-up bronze rows with padded numbers and null tokens in typed columns.
    df = spark.createDataFrame(
        [(" 7 ", "NULL", "Bikes", " 2020-01-02 03:04:05.000006 ", "g"), ("8", None, "x", "None", "g")],
        "ProductSubcategoryID string, ProductCategoryID string, Name string, ModifiedDate string, rowguid string",
    ).select("ProductSubcategoryID", "ProductCategoryID", "Name", "rowguid", "ModifiedDate")
    typed = type_bronze(ENTITIES["product_subcategory"], df).collect()
    assert typed[0].ProductSubcategoryID == 7 and typed[0].ProductCategoryID is None
    assert typed[0].ModifiedDate.microsecond == 6 and typed[1].ModifiedDate is None
    bad = spark.createDataFrame([("x1", "1", "n", "g", "2020-01-01 00:00:00")], df.schema)
    with pytest.raises(Exception):
        type_bronze(ENTITIES["product_subcategory"], bad).collect()
    assert type_bronze(ENTITIES["product_subcategory"], bad, lenient=True).collect()[0].ProductSubcategoryID is None


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
@pytest.mark.parametrize("piece_bytes", [50, 1000])
def test_large_extracts_are_read_in_pieces_with_the_same_rows(spark, line_end, piece_bytes):
    """Made-up rows with line breaks, quotes, commas and other scripts, cut at many places."""
    values = [b"plain", b'"two\nlines, ""quoted"""', b"", b'""', "Größe 漢字".encode(), b'"\n\n"', b'" pad "', b'"a""\n""b"', b'"x\r\ny"']
    lines = [b"%d,%s,G%d,2020-01-01 00:00:00" % (i, values[i % len(values)], i) for i in range(60)]
    data = line_end.join(lines[:30]) + 2 * line_end + line_end.join(lines[30:])
    root = _tree({"large/a.csv": data, "large/b c.csv": data + line_end, "large/small.csv": b"1,,,"})
    spec = ENTITIES["product_category"]
    whole = bronze.read_extract(spark, f"{root}/large", spec)
    pieces = bronze.read_extract(spark, f"{root}/large", spec, piece_bytes)
    assert sorted(map(repr, pieces.collect())) == sorted(map(repr, whole.collect()))
    assert pieces.count() == 121
    if piece_bytes == 50:
        assert pieces.rdd.getNumPartitions() > 20


def test_malformed_records_of_large_extracts_name_their_file(spark):
    root = _tree({"large/bad.csv": b"1,Bikes,G1,2020-01-01 00:00:00\n" * 9 + b"2,Bikes,G2\n"})
    with pytest.raises(Exception, match="MALFORMED record while reading file file:.*bad.csv"):
        bronze.read_extract(spark, f"{root}/large", ENTITIES["product_category"], 50).collect()


def test_compressed_extracts_are_read_whole(spark):
    lines = b"1,Bikes,G1,2020-01-01 00:00:00\n" * 50
    root = _tree({"large/a.csv.gz": gzip.compress(lines), "large/b.csv": lines})
    assert bronze.read_extract(spark, f"{root}/large", ENTITIES["product_category"], 40).count() == 100


@pytest.mark.parametrize("block_bytes", [1, 5, 16])
def test_records_may_span_blocks_of_a_piece(monkeypatch, block_bytes):
    monkeypatch.setattr(csv_pieces, "BLOCK_BYTES", block_bytes)
    expected = ['1,"a\nb ""c\n"""\n', "2,x\n", '3,"\n\n"\n', "4,end"]
    data = "".join(expected).encode()
    path = f"{_tree({'a.csv': data})}/a.csv"
    batches = csv_pieces._piece_records(0, 0, f"file://{path}", 0, len(data))
    assert [record for batch in batches for record in batch.column(1).to_pylist()] == expected
    (ends,) = csv_pieces._line_ends(0, 0, f"file://{path}", 0, len(data))
    assert ends.to_pylist() == [{"piece": 0, "quotes": data.count(b'"'), "outside": data.index(b"2,x"), "inside": data.index(b"b ")}]
