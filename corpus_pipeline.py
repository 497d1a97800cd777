"""Corpus preprocessing pipeline: language filtering, near-duplicate removal, substring deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves its input columns, regardless
of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from starshelf.llm.language import LanguageModel
from starshelf.llm.packing.job import pack
from starshelf.llm.packing.pieces import tokenize_into_pieces
from starshelf.llm.simhash import drop_near_duplicates
from starshelf.llm.suffix_dedup.job import remove_duplicate_substrings
from starshelf.llm.tables import PACKING_TOKENIZER, load, resolve_tokenizer_path
from starshelf.sources.scratch import replace_stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop documents it cannot confidently classify.

    Null texts and texts with no letters are dropped. Unlabeled documents are classified like any other, but if
    none are labeled, there is no training data and all documents are dropped.
    """
    classified = LanguageModel.fit(docs).identify(
        _pack_columns_as_struct(docs), "document.text"
    )
    return classified.filter(~col("rejected")).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null texts and texts with no words are duplicates of each other. Duplicate rows are kept once, and rows with
    a null id are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of each 100-byte substring. Drop a document only if all of its text is removed.

    ``n_chars`` is updated to match the new text. Null texts, empty texts and rows with a null id pass through
    unchanged. Duplicate rows are treated as one document.
    """
    deduplicated = remove_duplicate_substrings(
        _pack_columns_as_struct(docs), "document.doc_id", "document.text"
    )
    is_unchanged = size("removed") == 0
    updated_columns = {"text": col("kept_text"), "n_chars": length("kept_text")}
    columns = {name: col("document")[name] for name in docs.columns}
    for name in updated_columns.keys() & columns.keys():
        columns[name] = when(is_unchanged, columns[name]).otherwise(
            updated_columns[name]
        )
    remaining = deduplicated.filter(is_unchanged | (col("kept_text") != ""))
    return remaining.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence.

    A null or empty text becomes a single EOS token. All rows are packed, including duplicates and null ids.
    """
    packed = pack(tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER)))
    return packed.withColumnRenamed("id", "doc_id").withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_stage(docs, stage(spark, docs, sf_dir))
    return docs


def _pack_columns_as_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in one struct to avoid name collisions with an operator's output columns."""
    return docs.select(struct("*").alias("document"))
