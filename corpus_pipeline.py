"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

A stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the last
return a subset of `docs` with the columns unchanged. The first stage drops null texts; run standalone, the other
stages treat them as empty. All stages accept an empty table, and texts are never truncated. Duplicate rows are
treated identically until exact deduplication keeps one, and extra columns are preserved regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stayscope.llm.exact_dedup import drop_exact_duplicates
from stayscope.llm.language_id import filter_by_language, fit_language_model
from stayscope.llm.packing import pack_pieces, tokenize_into_pieces
from stayscope.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.llm.tables import LABELS, read_documents, resolve_tokenizer_path
from stayscope.llm.toxicity import drop_toxic, fit_toxicity_model
from stayscope.llm.vocabulary import load_vocabulary
from stayscope.sources.storage import delete_staged, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on documents with a language label, and drop texts that clearly match no language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents, and drop documents that score 0.7 or higher."""
    return drop_toxic(docs, fit_toxicity_model(docs, LABELS.read_from(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its place in a 4,096-token sequence."""
    pieces = tokenize_into_pieces(
        docs,
        load_vocabulary(resolve_tokenizer_path(PACKING_TOKENIZER)),
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is staged as Parquet in the shared directory and read back, then
    deleted once the next result is written."""
    docs = read_documents(spark, sf_dir)
    for index, (name, apply_stage) in enumerate(STAGES):
        previous_docs = docs
        docs = stage(apply_stage(spark, docs, sf_dir), name)
        if index:
            delete_staged(previous_docs)
    return docs
