"""Report queries that run the corpus operators with production settings on a data directory or a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from stayscope.functions.literals import array_literal
from stayscope.functions.once import with_column_once
from stayscope.llm.bpe import encode
from stayscope.llm.exact_dedup import mark_exact_duplicates
from stayscope.llm.expressions import fold_id
from stayscope.llm.katz import fit_katz, score_texts
from stayscope.llm.language_id import fit_language_model, identify_languages
from stayscope.llm.licenses import fit_license_model, scan_licenses
from stayscope.llm.line_frequency import remove_frequent_lines
from stayscope.llm.packing import pack_pieces, tokenize_into_pieces
from stayscope.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from stayscope.llm.sharding import assign_shards, build_lookup_table, write_shards
from stayscope.llm.simhash import group_near_duplicates
from stayscope.llm.tables import (
    DOCUMENTS,
    LABELS,
    read_documents,
    resolve_tokenizer_path,
)
from stayscope.llm.text_measures import add_text_metrics
from stayscope.llm.toxicity import fit_toxicity_model, score_toxicity
from stayscope.llm.vocabulary import load_vocabulary
from stayscope.llm.whitening import fit_whitening, identity_error, whiten
from stayscope.sources.storage import make_unique_path

N_SHARDS = 64
REVERSIBLE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
N_COMPONENTS = 8


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate removal counts, and whether it passes the quality filter."""
    cleaned = remove_frequent_lines(add_text_metrics(read_documents(spark, data_dir)))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    is_kept = ~col("base_failed") & ~col("depleted")
    return cleaned.select(
        "doc_id",
        *metric_cols,
        is_kept.alias("kept"),
        "n_removed_lines",
        "removed_chars",
        "depleted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group, linking pairs within Hamming distance 4."""
    return group_near_duplicates(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(REVERSIBLE_TOKENIZER))
    return encode(read_documents(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum of its token ids."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(PACKING_TOKENIZER))
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), vocabulary, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus; `held_out` marks the rest."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", fold_id(4).eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in it is retained."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to the shared directory as 64 shards, and read back each document's shard assignment."""
    sharded = assign_shards(
        read_documents(spark, data_dir), build_lookup_table(range(N_SHARDS))
    )
    written = write_shards(sharded, make_unique_path(spark, "shards"))
    return written.select(
        "doc_id", "slot", "shard", octet_length("text").cast("long").alias("text_bytes")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels; `held_out` marks the other third."""
    held_out = fold_id(3).eqNullSafe(1)
    model = fit_toxicity_model(
        DOCUMENTS.read_from(spark, data_dir),
        LABELS.read_from(spark, data_dir).filter(~held_out),
    )
    return score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their strictest terms, and the evidence per paragraph."""
    scanned = scan_licenses(
        read_documents(spark, data_dir),
        fit_license_model(DOCUMENTS.read_from(spark, data_dir)),
    )
    return scanned.select("doc_id", "licenses", "license_terms", "license_findings")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a trigram model fit on 6/7 of the corpus; `held_out` marks the rest."""
    docs = read_documents(spark, data_dir)
    held_out = fold_id(7).eqNullSafe(2)
    model = fit_katz(docs.filter(~held_out))
    return score_texts(docs.filter(held_out), model, with_training=True).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Return each prefix with its conversation count, subtree statistics and a digest of the ids that end there."""
    return with_terminal_digests(build_prefix_trie(conversations)).drop(
        "node", "parent"
    )


def whitened_coordinates(vectors: DataFrame) -> DataFrame:
    """Whiten integer embeddings, returning one row per vector and component with validation metrics.

    `deviation` is the vector's squared distance from the mean, times the squared number of vectors. It is exact,
    or null on 64-bit overflow.
    """
    model = fit_whitening(vectors, N_COMPONENTS)
    whitened = whiten(vectors.filter(model.applies_to(col("embedding"))), model)
    entries = whitened.select(posexplode("embedding").alias("place", "entry"))
    sums = [
        total
        for _, total in sorted(entries.groupBy("place").agg(try_sum("entry")).collect())
    ]
    n = lit(model.moments.n).cast("long")
    scaled_diffs = zip_with(
        "embedding",
        array_literal(sums).cast("array<long>"),
        lambda x, s: try_subtract(try_multiply(n, x), s),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return (
        with_column_once(
            whitened.withColumn("deviation", deviation), "whitened", col("whitened")
        )
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            array_literal(model.explained.tolist())
            .cast("array<double>")[col("place")]
            .alias("explained"),
            lit(identity_error(whitened)).alias("identity_error"),
        )
    )
