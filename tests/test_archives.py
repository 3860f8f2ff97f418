import datetime as dt
import gzip
import os


def _listing(spark, names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_views_for_ad_hoc_sql(spark, data_dir):
    from meteoflow.sources.tables import register_views

    names = register_views(spark, f"{data_dir}/sf0.001")
    assert "daily_obs" in names
    n = spark.sql("SELECT count(*) AS n FROM daily_obs WHERE year = 2024").collect()[0].n
    assert n == spark.read.parquet(f"{data_dir}/sf0.001/daily_obs.parquet").filter("year = 2024").count()
