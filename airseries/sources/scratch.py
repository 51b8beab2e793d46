"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from airseries.session import is_local


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="airseries-")
