"""Tests for the predefined queries and the corpus pipeline on the generated tables."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketmesh.llm import queries
from tests.llm.corpus import documents, make_edge_case_corpus, split_words
from tests.llm.test_byte_bpe import reference_encoder
from tests.llm.test_line_dedup import brute_force
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.llm.test_tokens import BYTES, WORDS, reference_token_ids, unpack_token_ids
from tests.test_executor_loss import losing_executors


def column_by_id(path: str, column: str = "text") -> dict:
    table = pq.read_table(path).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def checksum(ids) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(small_tables):
    return column_by_id(f"{small_tables}/documents.parquet")


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "deduplicated_lines", "embedding_groups"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
    expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
    actual_df = getattr(queries, name)(spark, medium_tables)
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_language_model_outperforms_add_one_smoothing_on_held_out_documents(
    spark, small_tables, texts
):
    rows = sorted(queries.language_model_scores(spark, small_tables).collect())
    expected = [
        (doc_id, crc32(b"%d" % doc_id) % 7 == 2, len(split_words(texts[doc_id])) + 1)
        for doc_id in texts
    ]
    assert [row[:3] for row in rows] == expected
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_predictions_match_held_out_labels(spark, medium_tables):
    labels = column_by_id(f"{medium_tables}/labels.parquet", "quality")
    rows = queries.quality_scores(spark, medium_tables).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_packed_piece_checksums(spark, small_tables, texts):
    token_ids = dict(zip(texts, reference_token_ids(WORDS, texts.values(), 1)))
    pieces = queries.packed_pieces(spark, small_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_stored_token_checksums(spark, small_tables, texts):
    token_ids = reference_token_ids(BYTES, texts.values(), 2)
    offsets = np.cumsum([0, *map(len, token_ids)])
    expected = list(zip(texts, offsets, map(len, token_ids), map(checksum, token_ids)))
    assert sorted(queries.stored_tokens(spark, small_tables).collect()) == expected


def test_simhash_groups_returns_hex_fingerprints(spark, small_tables, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, small_tables).collect()) == expected


def test_round_trip_digests(spark, small_tables, texts):
    encode, expected = reference_encoder(), []
    for doc_id, text in texts.items():
        digests = (
            sha256(part.encode()) for part in (",".join(map(str, encode(text))), text)
        )
        expected.append(
            (doc_id, len(encode(text)), *(digest.hexdigest() for digest in digests))
        )
    assert (
        sorted(queries.byte_pair_round_trip(spark, small_tables).collect()) == expected
    )


@pytest.mark.parametrize(
    "name", ["language_model_scores", "deduplicated_lines", "simhash_groups"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables, name):
    query = getattr(queries, name)
    with losing_executors(spark) as losses:
        actual = query(spark, small_tables).collect()
    assert losses and sorted(actual) == sorted(query(spark, small_tables).collect())


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, medium_tables, tmp_path
):
    pieces = (
        corpus_pipeline.run(spark, medium_tables, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    output_paths = [tmp_path / name for name, _ in corpus_pipeline.STAGES]
    filtered, line_deduped, doc_deduped = map(column_by_id, output_paths[:3])

    labels = column_by_id(f"{medium_tables}/labels.parquet", "quality")
    assert (
        np.mean([(doc_id in filtered) == quality for doc_id, quality in labels.items()])
        > 0.98
    )
    assert (
        filtered
        != line_deduped
        == {doc_id: text for doc_id, text, _ in brute_force(filtered.items())}
    )
    assert list(column_by_id(output_paths[1], "n_chars").values()) == [
        *map(len, line_deduped.values())
    ]
    groups = reference_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in line_deduped.items()}
    )
    assert (
        line_deduped
        != doc_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in groups.values()}
    )
    token_ids = defaultdict(list)
    for piece in pieces:
        token_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert token_ids == dict(
        zip(doc_deduped, reference_token_ids(WORDS, doc_deduped.values(), 1))
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_corpus(seed=13), (None, "no id")]],
    ids=["none", "odd"],
)
def test_stages_handle_edge_case_rows_and_extra_columns(spark, small_tables, rows):
    docs_df = documents(
        spark, rows, "score", "keep", "doc", "fingerprint", "ids", "a.b"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, small_tables)
        assert filtered_df.dtypes == docs_df.dtypes
        assert bool(rows) <= len(filtered_df.collect()) <= len(rows)
    assert pack(spark, docs_df, small_tables).filter("start = 0").count() == len(rows)
