"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents.parquet` (`doc_id`, `text`, `lang`, `n_chars` and any other columns),
`labels.parquet` and `benchmark.parquet`. Every stage except the last preserves its input columns,
regardless of their names or null values. Stages that can remove text recompute `n_chars`. All
stages process long texts without truncation and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airseries.llm.decontamination import decontaminate
from airseries.llm.frames import nest_columns, unnest_columns
from airseries.llm.line_templates import drop_template_lines
from airseries.llm.queries import grade_by_labels, pack_with_checksums, read_table
from airseries.llm.simhash import drop_near_duplicates
from airseries.session import build_session
from airseries.sources.scratch import new_scratch_path


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that a classifier trained on the labels predicts are junk or toxic.

    Rows are scored independently, and null text is treated as empty. A row with a probability of
    exactly 0.5 is kept. If there are no usable labels, all rows are kept.
    """
    scored = grade_by_labels(nest_columns(docs), read_table(spark, sf_dir, "labels"))
    return unnest_columns(scored.filter("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template and drop documents left blank as a result.

    Each template is kept in the first document that contains it. Otherwise, an article with many
    near-duplicates would be removed from all of them before the next stage could keep one. Null
    and empty texts are unchanged, and duplicate rows are treated identically.
    """
    cleaned = drop_template_lines(nest_columns(docs), keep_first=True)
    has_content = (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
    return _update_char_counts(unnest_columns(cleaned.filter(has_content)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each cluster of exact and near-duplicates.

    Identical rows are deduplicated to one. Null and empty texts form a single cluster, and null
    IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove smaller benchmark overlaps from the rest.

    Rows are evaluated independently. A document is contaminated if at least 5% of its words
    overlap the benchmark; null and empty texts are never contaminated.
    """
    return _update_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return the chunks with their IDs.

    Every row is packed; null or empty text yields only the end token. Rows without a `lang` are
    grouped together, and similarity ties are broken by the lowest `doc_id`.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, passing intermediate results as Parquet in shared storage."""
    temp_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{temp_dir}/{name}")
        docs = spark.read.parquet(f"{temp_dir}/{name}")
    return final_stage(spark, docs, sf_dir)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
