"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from repomart.llm import (
    decontamination,
    language_id,
    markov,
    near_duplicates,
    packing,
    secret_scan,
)
from repomart.llm.encoding import Vocabulary
from repomart.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    PACKED_EOS_ID,
    SEQUENCE_LENGTH,
    VOCABULARY_FILE,
)
from repomart.session import build_session
from repomart.sources.storage import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` labels."""
    return language_id.filter_known_languages(
        docs, language_id.train_bloom_filters(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with a null id or no words are kept."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.remove_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    model = markov.train_model(markov.generate_training_samples(docs))
    return secret_scan.mask_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its checksum and packed position. Null text yields only the EOS token."""
    chunks = packing.tokenize_and_chunk(
        docs, Vocabulary.named(VOCABULARY_FILE), SEQUENCE_LENGTH, PACKED_EOS_ID
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next stage completes."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    arguments = parser.parse_args(argv)
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), arguments.data)
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
