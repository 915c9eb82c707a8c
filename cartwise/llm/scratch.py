"""Intermediate tables of one run, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.code_path import send_package
from cartwise.session import work_root


class Scratch:
    """Tables of one run below the session's shared work folder.

    Writing a table and reading it back cuts the lineage: a lost executor
    recomputes from the stored rows, not from the raw input. ``drop`` removes
    a table this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        send_package(spark)
        self.spark = spark
        self.folder = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._paths)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths.append(path)
        table._scratch_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = table._scratch_path
        if path not in self._paths:
            raise ValueError(f"{path} was not written by this run")
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jpath, True)
