"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains `documents.parquet` and, for the queries that need them, `labels.parquet` and
`benchmark.parquet`. Vocabularies are read from `tokenizer_dir` (default: `$TOKENIZER_DIR`).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size, when

from airseries.llm.decontamination import find_contamination
from airseries.llm.frames import select_id_and_text
from airseries.llm.licenses import scan_licenses
from airseries.llm.line_templates import drop_template_lines
from airseries.llm.lm_scoring import score_documents
from airseries.llm.packing import pack_by_retrieval
from airseries.llm.passage_dedup import remove_repeats
from airseries.llm.quality_classifier import fit_grader, grade_documents
from airseries.llm.quality_rules import clean_lines
from airseries.llm.simhash import near_duplicate_classes
from airseries.llm.token_files import read_documents, write_token_files
from airseries.sources.scratch import new_scratch_path

END_ID = 2
# Ordinal grades derived from the labels.
TOXIC, JUNK, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def template_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus."""
    return drop_template_lines(_read_texts(spark, folder))


def arrow_token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files; read back each document's location, length and checksum."""
    output_path = new_scratch_path(spark, "token-files")
    vocabulary_path = _vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(_read_texts(spark, folder), output_path, vocabulary_path, END_ID)
    return (
        read_documents(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines and passages from each text and report the removed spans."""
    return remove_repeats(_read_texts(spark, folder))


def line_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's statistics, removed line counts per rule and `kept` flag."""
    return clean_lines(_read_texts(spark, folder)).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's benchmark contamination: overlap size, matched items and spans."""
    overlap_df = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def recurrent_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's log probability with models fitted to the corpus, holding out a seventh."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_read_texts(spark, folder), is_held_out)


def retrieval_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return the document segments."""
    return pack_with_checksums(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's hexadecimal fingerprint and near-duplicate cluster."""
    clusters_df = near_duplicate_classes(
        _read_texts(spark, folder), shingle_words=3, max_distance=3
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_digest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences and licence notices in each text."""
    return scan_licenses(_read_texts(spark, folder))


def ordinal_quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's expected grade, probability of being clean and `kept` flag."""
    return grade_by_labels(
        _read_texts(spark, folder), read_table(spark, folder, "labels")
    ).drop("text")


def grade_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to `labels` (`doc_id`, `quality`, `toxic`), grade `docs` and flag clean ones.

    Toxic text ranks below low-quality text. Labels are ignored if a null leaves their grade
    undetermined.
    """
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    model = fit_grader(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_documents(docs, model, min_grade=CLEAN)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using a corpus-wide neighbour search and add a checksum to each segment."""
    vocabulary_path = _vocabulary(tokenizer_dir, "word_bpe_49k.json")
    packed_df = pack_by_retrieval(
        docs, vocabulary_path, END_ID, window=4_096, topic=col("lang")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return select_id_and_text(read_table(spark, folder, "documents"))


def _vocabulary(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
