"""Helpers for loading common query inputs."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.model import Model
from stayscope.sources.models import load_latest_model
from stayscope.sources.tables import CHURN_MODELS, Table


def read_input_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    return [table.read_from(spark, data_dir) for table in tables]


def get_input_paths(data_dir: str, *tables: Table) -> list[str]:
    return [table.path_in(data_dir) for table in tables]


def load_newest_model(spark: SparkSession, data_dir: str) -> Model:
    return load_latest_model(CHURN_MODELS.read_from(spark, data_dir))
