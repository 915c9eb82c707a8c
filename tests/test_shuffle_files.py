"""Steps whose result is stored or gathered leave no shuffle files behind."""

import time

import pytest
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.session import brief_shuffles
from cartwise.sources.sinks import write_parquet


@pytest.fixture
def left_behind(spark):
    """Runs a step and names the shuffle files that it leaves, after a while for those that are being removed."""

    def files() -> set[str]:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    def after(step) -> set[str]:
        before = files()
        step()
        for _ in range(50):
            if not files() - before:
                break
            time.sleep(0.1)
        return files() - before

    return after


def _rows(spark):
    x = (F.col("id") % 7).cast("double")
    return spark.range(500).select("id", x.alias("x"), (F.col("id") % 3).cast("double").alias("z"), (x > 3).cast("int").alias("y"))


def test_stored_table(spark, left_behind, tmp_path):
    sums = _rows(spark).groupBy("x").agg(F.sum("z").alias("z"))
    assert not left_behind(lambda: write_parquet(sums, str(tmp_path / "sums")))


def test_importance_of_inputs(spark, left_behind, data_root):
    source = f"{data_root}/sf0.001"
    jobs.train_sample(spark, source, 0.1, 42).count()
    assert not left_behind(lambda: jobs.forest_feature_importance(spark, source, 0.1, 7))


def test_setting_is_restored(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), brief_shuffles(spark):
        assert spark.conf.get(key) == "true"
        raise ValueError
    assert spark.conf.get(key) == before
