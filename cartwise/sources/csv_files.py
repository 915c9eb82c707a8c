"""Shop tables delivered as CSV files.

``store_csv_tables`` turns a folder of ``<name>.csv`` into one of
``<name>.parquet``, which every job takes as its source folder. A row with a
cell that does not fit its column is kept apart with its file, its text and
the reason; no cell silently becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources.tables import SCHEMAS, table_path

#: Quotes inside quoted cells are doubled; white space belongs to the cell.
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: What the reader puts for a cell without text, so that an empty quoted cell stays an empty text.
READ_FORMAT = CSV_FORMAT | {"nullValue": "\u0001", "emptyValue": ""}
RECORD = "_record"


def _reason(schema: T.StructType) -> Column:
    cells = F.from_csv(RECORD, ", ".join(f"{f.name} string" for f in schema), {k: v for k, v in READ_FORMAT.items() if k != "header"})
    faults = [
        F.when(cells[f.name].isNotNull() & cells[f.name].try_cast(f.dataType).isNull(), f"{f.name} is no {f.dataType.simpleString()}")
        for f in schema
    ]
    found = F.concat_ws(", ", *faults)
    return F.when(found != "", found).otherwise("cells do not fit the columns")


def read_csv_table(spark: SparkSession, source_dir: str, name: str, multi_line: bool = True) -> DataFrame:
    """Rows as delivered; ``_record`` holds the text of a malformed row, else null.

    Cells may hold line breaks. Where none do, ``multi_line=False`` lets Spark
    split large files among tasks.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(RECORD, T.StringType())])
    reader = spark.read.schema(schema).options(**READ_FORMAT, multiLine=multi_line, mode="PERMISSIVE")
    return reader.option("columnNameOfCorruptRecord", RECORD).csv(table_path(source_dir, name, "csv"))


def store_csv_tables(spark: SparkSession, source_dir: str, out_dir: str, multi_line: bool = True) -> str:
    """Write the readable rows of all tables to ``out_dir`` and the others to its ``malformed`` folder."""
    for name, schema in SCHEMAS.items():
        rows = read_csv_table(spark, source_dir, name, multi_line)
        # all columns are written, so every cell is parsed and checked
        rows.where(F.col(RECORD).isNull()).drop(RECORD).write.mode("overwrite").parquet(table_path(out_dir, name))
        (
            rows.select("*", F.col("_metadata.file_path").alias("file"))
            .where(F.col(RECORD).isNotNull())
            .select(*schema.names, "file", F.col(RECORD).alias("original"), _reason(schema).alias("reason"))
            .write.mode("overwrite")
            .parquet(f"{out_dir}/malformed/{name}")
        )
    return out_dir
