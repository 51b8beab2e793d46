"""Station lookup file: a JSON object mapping ID to name, sorted numerically, one entry per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    substr,
    to_json,
    when,
)

from airseries.operators.numbering import number_rows
from airseries.sources import files
from airseries.sources.scratch import new_scratch_path


def write_lookup(stations: DataFrame, path: str) -> None:
    """Export the `id` and `name` of distinct stations to one file, overwriting any previous export.

    Spark sorts and formats the entries in parallel; the part files are then concatenated as bytes.
    """
    spark = stations.sparkSession
    max_id = stations.agg(F.max("id")).first()[0]
    entry_json = to_json(create_map(col("id").cast("string"), "name"))
    entry = substr(entry_json, lit(2), length(entry_json) - 2)
    separator = when(col("id") == lit(max_id), "").otherwise(",")

    temp_dir = new_scratch_path(spark, "lookup")
    stations.orderBy("id").select(concat(lit("    "), entry, separator)).write.text(
        temp_dir
    )
    part_names = files.list_folder(spark, temp_dir, "part-*")
    part_names.sort(key=lambda name: int(name.split("-")[1]))
    files.concatenate(
        spark, [f"{temp_dir}/{name}" for name in part_names], path, "{\n", "}\n"
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported lookup, returning each entry's `id`, `name` and `position` in the file."""
    entry_json = concat(lit("{"), rtrim("value", lit(",")), lit("}"))
    entries = (
        spark.read.text(path)
        .filter(~col("value").isin("{", "}"))
        .select(
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            explode(from_json(entry_json, "map<string, string>")).alias("id", "name"),
        )
    )
    numbered = number_rows(entries, ["block", "line"], "position")
    return numbered.select(col("id").cast("bigint"), "name", "position")
