"""Corpus table definitions and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")

# A file of up to this size is usually a single row group, which only one task can read.
_SINGLE_PARTITION_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A corpus stored in one small file is repartitioned to use all cores."""
    documents = DOCUMENTS.read_from(spark, data_dir)
    files = documents.inputFiles()
    if len(files) != 1:
        return documents
    file_info = (
        spark.read.format("binaryFile")
        .load(DOCUMENTS.path_in(data_dir))
        .select("length")
        .first()
    )
    if file_info and file_info.length <= _SINGLE_PARTITION_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
