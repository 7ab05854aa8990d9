"""Ready-to-run corpus jobs over a data directory, with equivalent DuckDB SQL where possible.

For jobs with large outputs, such as texts or token ids, the query returns digests instead.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
    size,
)

from marketmesh.llm import language_model, line_dedup, packing, simhash
from marketmesh.llm.arrays import lengths_to_offsets
from marketmesh.llm.byte_bpe import BytePairEncoding
from marketmesh.llm.columns import assign_fold, ids_and_texts
from marketmesh.llm.embedding_dedup import CoverForest
from marketmesh.llm.quality import QualityClassifier
from marketmesh.llm.tasks import Batches, map_batches
from marketmesh.llm.token_store import TokenStore
from marketmesh.llm.tokens import tokenizer_path
from marketmesh.llm.vector_search import BitSlicedIndex
from marketmesh.storage.scratch import create_scratch_folder

MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.fit_corpus(
        docs, held_out=assign_fold("doc_id", 7) == 2, order=3
    ).scores()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the document segments of 2,048-token sequences, with token ids and their CRC-32."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    sequences = packing.pack_documents(docs, tokenizer_file, end_id=1, length=2048)
    segments = packing.document_pieces(sequences).withColumn("ids_crc32", crc32("ids"))
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex(vectors, scale=64).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

NEAREST_VECTORS_SQL = f"""
WITH quantised AS (
    SELECT vec_id, list_transform(v, lambda x: floor(64 * x)) AS v FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality_classifier(docs, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    held_out = _label_is_held_out().alias("held_out")
    return classifier.scores(docs).select("doc_id", held_out, "score", predicted)


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a quality classifier, holding out a quarter of the labels for evaluation."""
    return QualityClassifier.fit(docs, labels.filter(~_label_is_held_out()))


def _label_is_held_out() -> Column:
    return assign_fold("doc_id", 4) == 2


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids to Parquet, and read back its offset and checksum."""
    store = TokenStore(spark, output_dir or create_scratch_folder(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.documents(), _with_checksums, schema)


def _with_checksums(batches: Batches) -> Batches:
    for docs in batches:
        ids = docs["ids"].flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(docs["ids"].value_lengths().to_numpy())
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        yield docs.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and hash the remaining text."""
    docs = ids_and_texts(read_table(spark, data_dir, "documents"))
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    docs_with_counts = docs.withColumn("n_lines", (newline_count + 1).cast("long"))
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_length=40, min_documents=5)
    deduplicated = line_dedup.apply_bitmaps(
        docs_with_counts, bitmaps, count_as="n_dropped"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (stays), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.95, and keep one per group."""
    return CoverForest(read_table(spark, data_dir, "embeddings")).groups(
        min_cosine=0.95
    )


EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE finite AS MATERIALIZED ({_FINITE_VECTORS}
), usable AS (
    SELECT * FROM finite WHERE list_inner_product(v, v) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (3-word shingles) differ in at most 3 bits."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both results."""
    encoding = BytePairEncoding.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ids = col("ids")
    return encoding.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(encoding.decode(ids), 256).alias("decoded_sha256"),
    )
