"""Load corpus tables from a data directory and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from starshelf.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, or else in ``TOKENIZER_DIR``. Only the submitting host needs it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)
