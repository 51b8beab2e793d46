"""Test that rows with a null id are distinguished by their text alone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, explode, lit, md5

from airseries.llm.licenses import scan_licenses
from airseries.llm.passage_dedup import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import make_sentence

SAMPLE_LINE = make_sentence(1, 25)


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Return two null-id documents with the same last line and colliding 32-bit text hashes."""
    text = concat(md5(col("id").cast("string")), lit(f"\n{SAMPLE_LINE}")).alias("text")
    ids_by_hash = (
        spark.range(300_000).groupBy(F.hash(text)).agg(collect_list("id").alias("ids"))
    )
    colliding_ids = (
        ids_by_hash.filter("size(ids) = 2").limit(1).select(explode("ids").alias("id"))
    )
    return corpus.make_documents_df(
        spark, [(None, row.text) for row in colliding_ids.select(text).collect()]
    )


def test_license_scan_keeps_both_documents_on_hash_collision(lookalikes):
    assert scan_licenses(lookalikes).count() == 2


def test_deduplicates_shared_line_on_hash_collision(lookalikes):
    assert sorted(
        SAMPLE_LINE in row.text for row in remove_repeats(lookalikes).collect()
    ) == [False, True]
