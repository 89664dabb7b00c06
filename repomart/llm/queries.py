"""Predefined queries that take ``(spark, data_dir)`` and run each operator on all documents with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from repomart.llm import (
    decontamination,
    language_id,
    licenses,
    markov,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    token_counts,
    token_store,
)
from repomart.llm.encoding import Vocabulary
from repomart.sources.storage import create_scratch_folder
from repomart.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
BENCHMARK = InputTable("benchmark", "item_id long, text string")

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
PACKED_EOS_ID = 2
STORED_EOS_ID = 0


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out)
    bloom_filters = language_id.train_bloom_filters(documents.filter("NOT held_out"))
    return language_id.predict_language(documents, bloom_filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using language profiles from the same corpus."""
    documents = DOCUMENTS.read(spark, data_dir)
    return quality.evaluate_quality(
        documents, quality.build_language_profiles(documents)
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document contains the item."""
    return decontamination.find_leaks(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions, with labels for those mentions and for any license notices."""
    findings = licenses.scan_licenses(DOCUMENTS.read(spark, data_dir))
    return findings.withColumns(
        {column: array_join(column, ",") for column in ("base_labels", "labels")}
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""
    documents = DOCUMENTS.read(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        documents, markov.train_model(markov.generate_training_samples(documents))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and in each of its paragraphs."""
    sections = token_counts.split_lead_and_paragraphs(col("text"))
    return token_counts.count_tokens_per_section(
        DOCUMENTS.read(spark, data_dir), sections, Vocabulary.named(VOCABULARY_FILE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    documents = DOCUMENTS.read(spark, data_dir)
    vocabulary = Vocabulary.named(VOCABULARY_FILE)
    chunks = packing.tokenize_and_chunk(
        documents, vocabulary, SEQUENCE_LENGTH, PACKED_EOS_ID
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's token offset and checksum."""
    folder = create_scratch_folder(spark)
    token_store.write_tokens(
        DOCUMENTS.read(spark, data_dir),
        folder,
        Vocabulary.named(VOCABULARY_FILE),
        STORED_EOS_ID,
    )
    return (
        token_store.read_tokens(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
