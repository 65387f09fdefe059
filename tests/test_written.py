"""Tables and files that jobs write beside the rows they return."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from platewise.plans import meal_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_combined_and_clean_tables_are_written(spark, data_dir, tmp_path):
    combined = meal_tables.combine_meals(spark, data_dir, f"{tmp_path}/combined")
    clean = meal_tables.clean_meals(spark, data_dir, f"{tmp_path}/clean")
    kept, rejected = (spark.read.parquet(f"{tmp_path}/clean/{t}") for t in ("clean_meals", "reject_log"))
    assert _rows(kept) == _rows(clean)
    assert rejected.where("reject_reason is null").count() == 0
    ids = kept.select("meal_record_id").union(rejected.select("meal_record_id"))
    assert _rows(ids) == _rows(spark.read.parquet(f"{tmp_path}/combined").select("meal_record_id"))
    assert combined.count() == ids.count()


def test_every_missing_column_is_named(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/meal_lines.parquet").drop("quantity", "food_id").write.parquet(f"{tmp_path}/meal_lines.parquet")
    spark.read.parquet(f"{data_dir}/food_catalog.parquet").drop("calories").write.parquet(f"{tmp_path}/food_catalog.parquet")
    with pytest.raises(ValueError, match="food_id, quantity, calories"):
        meal_tables.validate_meals(spark, str(tmp_path))
