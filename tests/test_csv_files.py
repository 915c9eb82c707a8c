"""CSV deliveries: values come back unchanged, malformed rows are kept apart."""

from cartwise import jobs
from cartwise.sources.csv_files import CSV_FORMAT, store_csv_tables
from cartwise.sources.tables import SCHEMAS, read_table
from tests.compare import normalise


def _write(spark, source, out):
    for name in SCHEMAS:
        read_table(spark, source, name).write.options(**CSV_FORMAT).csv(f"{out}/{name}.csv")


def test_a_job_gives_the_same_rows_from_csv(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    _write(spark, source, tmp_path / "csv")
    stored = store_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "stored"))
    for name in SCHEMAS:
        a, b = read_table(spark, source, name), read_table(spark, stored, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert spark.read.parquet(f"{stored}/malformed/{name}").count() == 0
    want, got = jobs.denormalised_lines(spark, source), jobs.ingest_csv_delivery(spark, str(tmp_path / "csv"))
    assert got.columns == want.columns
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.collect()))


def test_malformed_rows_are_kept_with_their_text_and_reason(spark, tmp_path):
    # made-up rows: a word for a number, quotes, commas, a line break, an empty and a missing name
    text = 'product_id,product_name,aisle_id,department_id\n1,"a, ""b""\nc",2,3\n2,x,A7,3\n3,"",2,\n4,,2,3\n'
    for name, schema in SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(text if name == "products" else ",".join(schema.names) + "\n")
    stored = store_csv_tables(spark, str(tmp_path), str(tmp_path / "stored"))
    rows = sorted(map(tuple, read_table(spark, stored, "products").collect()))
    assert rows == [(1, 'a, "b"\nc', 2, 3), (3, "", 2, None), (4, None, 2, 3)]
    bad = spark.read.parquet(f"{stored}/malformed/products").collect()
    assert [(r.product_id, r.original.strip(), r.reason) for r in bad] == [(2, "2,x,A7,3", "aisle_id is no int")]
    assert bad[0].file.endswith("products.csv")
