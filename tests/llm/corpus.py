"""Helpers for building small test corpora. All text, including the edge cases, is synthetic."""

import os
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba che di fo gu ha ji ko lu mé na ob pi qua ro sü ta ul vi wo".split()

# Names that the operators use for temporary columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_work0",
    "_WORK1",
    "row",
    "document",
    "rank",
    "salt",
    "line",
    "word",
    "count",
    "first",
    "token",
    "digest",
    "grade",
    "route",
    "shard",
    "license",
    "fingerprint",
    "a.b",
    "two words",
)


def make_sentence(seed: int, num_words: int) -> str:
    """Generate a sentence of synthetic words. Different seeds share no phrase."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)) + "."
    )


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and long texts, duplicates and unusual characters."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c\n"),
        (904, "one"),
        (905, "Two  Words"),
        (906, "İSTANBUL ΟΔΟΣ Straße é   a b\u0085 c 你好，世界 😀\x00 end"),
        (907, "it's <|endoftext|> #1,\r\n\r\n  we'll see...\n"),
        (908, "x" * 3_000),
        (909, "\n".join(make_sentence(9_000 + line, 300) for line in range(60))),
        (910, make_sentence(910, 70)),
        (910, make_sentence(910, 70)),
        (911, make_sentence(911, 60)),
        (911, make_sentence(912, 65)),
        (None, make_sentence(913, 55)),
        (None, None),
        (-(2**63), make_sentence(914, 5)),
        (2**63 - 1, make_sentence(915, 5)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, id_col: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the records without them."""
    rows = collect_records(df)
    assert all(
        row.pop(name) == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows


def sort_rows(rows) -> list:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)


def extract_ascii_words(text: str | None, pattern: bytes = rb"\S+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_with_reference_tokenizer(
    vocab_file: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and append EOS token id 2."""
    tokenizer = Tokenizer.from_file(vocabulary(vocab_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
