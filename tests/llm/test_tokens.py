"""Tests for encoding, packing and the Parquet token store against full-text tokenization."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marketmesh.llm import tokens
from marketmesh.llm.packing import document_pieces, pack_documents
from marketmesh.llm.token_store import StorageLayout, TokenStore
from marketmesh.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_corpus

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_TEXT_STRATEGY = st.text(
    "   \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aAsté\u0301Σ漢😀1.,~'<|>", max_size=40
)


def reference_token_ids(tokenizer_name: str, texts, *end_id) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, *end_id] for encoding in encodings]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2_000)
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"e": 0, " ": 1, "e ": 2, "?": 3}
    model = {
        "type": "BPE",
        "vocab": vocabulary,
        "merges": [["e", " "]],
        "unk_token": "?",
    }
    assert Encoder(json.dumps({"model": model}))(pa.array(["e e"])).to_pylist() == [
        [2, 0]
    ]


@pytest.mark.parametrize("length, partitions", [(50, 3), (2048, 8)])
def test_packed_sequences_match_concatenated_documents(spark, length, partitions):
    rows = [*make_edge_case_corpus(seed=2), (None, "a text without an id")]
    docs_df = documents(
        spark, rows, "ids", "part", "start", "offset", partitions=partitions
    )
    packed_df = pack_documents(
        docs_df, tokenizer_path(WORDS), end_id=1, length=length, pad_id=9
    )
    expected = reference_token_ids(WORDS, [text for _, text in rows], 1)
    token_stream = sum(expected, [])

    sequences = sorted(packed_df.collect())
    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(token_stream) // length))
    )
    assert sum(row.n_tokens for row in sequences) == len(token_stream)
    padding = [9] * (-len(token_stream) % length)
    assert (
        unpack_token_ids(b"".join(row.ids for row in sequences))
        == token_stream + padding
    )

    doc_sizes = [(doc_id, len(ids)) for (doc_id, _), ids in zip(rows, expected)]
    token_sources = [
        (doc_id, offset, size) for doc_id, size in doc_sizes for offset in range(size)
    ]
    position = 0
    for piece in document_pieces(packed_df).orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert (piece.doc_id, piece.start, piece.doc_tokens) == token_sources[position]
        assert piece.length == min(
            length - piece.offset, piece.doc_tokens - piece.start
        )
        assert (
            unpack_token_ids(piece.ids)
            == token_stream[position : position + piece.length]
        )
        position += piece.length
    assert position == len(token_stream)


@pytest.mark.parametrize("count, sizes", [(0, []), (4, [4]), (8, [8]), (11, [8, 8])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, sizes):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(count)])
    packed_df = pack_documents(docs_df, tokenizer_path(WORDS), end_id=1, length=8)
    assert [len(unpack_token_ids(row.ids)) for row in packed_df.collect()] == sizes


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def stored(request, spark, tmp_path_factory):
    rows = [*make_edge_case_corpus(seed=3, size=300), (None, "a text without an id")]
    store_dir = tmp_path_factory.mktemp("tokens")
    store = TokenStore(spark, store_dir)
    layout = StorageLayout(request.param, 20_000, 2_000, 8)
    store.write(
        documents(spark, rows, "ids", "part", "start"), tokenizer_path(BYTES), 2, layout
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    token_ids = reference_token_ids(BYTES, [text for _, text in rows], 2)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    return store, layout, store_dir, expected


def test_store_returns_all_documents_with_offsets(stored):
    store, _, _, expected = stored
    assert sorted(store.documents().collect(), key=lambda row: row.start) == expected


def test_parquet_files_use_configured_layout(stored):
    _, layout, store_dir, expected = stored
    files = [
        pq.ParquetFile(path) for path in sorted(store_dir.glob("documents/*.parquet"))
    ]
    doc_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert doc_ids == [row[0] for row in expected]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        layout.encoding
    ]
    assert any(encoding in group.column(3).encodings for group in row_groups)
    assert all(group.column(0).has_column_index for group in row_groups)
    assert all(group.column(3).has_offset_index for group in row_groups)


def test_range_reads_predicate_pushdown_and_column_pruning(stored):
    store, _, _, expected = stored
    token_stream = sum((row[3] for row in expected), [])
    for start, stop in [
        (5, 30_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
    ]:
        pieces = sorted(store.token_range(start, stop).select("start", "ids").collect())
        assert sum((piece.ids for piece in pieces), []) == token_stream[start:stop]
    lengths_df = store.documents().filter("doc_id = 50").select("n_tokens")
    assert lengths_df.collect() == [(row[2],) for row in expected if row[0] == 50]
    plan = lengths_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,50)" in plan and "ids" not in plan


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, []), tokenizer_path(BYTES), end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), tokenizer_path(BYTES), end_id=2)
    assert store.documents().collect() == store.token_range(0, 9).collect() == []
