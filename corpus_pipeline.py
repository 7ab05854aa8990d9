"""Build training sequences from raw documents: quality filtering, deduplication and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve their input columns, regardless of column names. Empty input produces empty output,
and long texts are never truncated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketmesh.llm import line_dedup, queries, simhash
from marketmesh.llm.tasks import dropping_shuffles
from marketmesh.session import session_builder
from marketmesh.storage.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels`` in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are scored on
    their text like any other row. If there are no negative labels, all documents are kept.
    """
    classifier = queries.quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return classifier.keep(docs, queries.MIN_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents and update ``n_chars``.

    Each such line is kept in only one document. No rows are dropped, even if their text is null or
    becomes empty. Duplicate rows count as one document, and rows with a null id keep all their
    lines.
    """
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_length=40, min_documents=5)
    deduped = line_dedup.apply_bitmaps(docs, bitmaps)
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the document with the lowest id per cluster.

    Null and empty texts count as duplicates of each other, as do identical rows. Rows with a null
    id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields only an EOS token.

    The result has one row per document chunk, with its position in the sequence, its token ``ids``
    encoded as little-endian unsigned 32-bit integers, and their checksum.
    """
    return queries.training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` (a scratch directory by default)
    and read back by the next stage. A stage's intermediate tables are cleaned up when it completes.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            with dropping_shuffles(spark):
                result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir)
