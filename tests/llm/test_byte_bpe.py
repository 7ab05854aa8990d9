import random
import sys
from base64 import b64decode

import pytest
import regex
import tiktoken
from pyspark.sql.functions import array, col, lit

from marketmesh.llm import byte_bpe
from marketmesh.llm.byte_bpe import BytePairEncoding, merge_with_heap
from marketmesh.llm.split_pattern import SPLIT_PATTERN, word_pattern
from marketmesh.llm.tokens import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_corpus

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_CHARS = (
    "   \n\t\r\x0b\x1c\x1f\x85\u00a0\u180e\u2003\u3000aaAstlé\u0301Σ漢😀1²٣.,'<|>"
)


def read_ranks() -> dict[bytes, int]:
    lines = map(bytes.split, tokenizer_path(RANK_FILE).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in lines}


def reference_encoder(ranks: dict[bytes, int] | None = None):
    ranks = ranks or read_ranks()
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.from_file(tokenizer_path(RANK_FILE))


@pytest.mark.parametrize("table_words", [0, 200, 1_000_000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, encoding, monkeypatch, table_words
):
    monkeypatch.setattr(byte_bpe, "TABLE_WORDS", table_words)
    rng = random.Random(4)
    encode = reference_encoder()
    texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=60)) for _ in range(200)]
    texts += ["a" * 255, " " * 5_000 + "x", "".join(rng.choices("etaoinshr", k=20_000))]
    rows = [
        *make_edge_case_corpus(seed=4, longest=5_000),
        *enumerate(texts, 1_000),
        (None, "no id"),
    ]
    encoded_df = encoding.encode(documents(spark, rows, "ids", "known", "rare", "word"))
    actual = encoded_df.withColumn("decoded", encoding.decode(col("ids"))).collect()
    assert actual == [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]


def test_each_vocabulary_entry_encodes_to_one_token(spark, encoding):
    vocab = [(token, rank) for token, rank in read_ranks().items() if token]
    vocab_df = spark.createDataFrame(vocab, "piece binary, rank int").coalesce(2)
    assert (
        vocab_df.filter(encoding.encode_word(col("piece")) != array("rank")).collect()
        == []
    )


def test_merges_rebuild_each_token_inside_longer_word(spark, encoding):
    # The byte 0xFF never occurs in valid UTF-8, so no merge involves it.
    ranks = read_ranks()
    words = [
        (token + b"\xff", [rank, ranks[b"\xff"]])
        for token, rank in ranks.items()
        if token
    ]
    words_df = spark.createDataFrame(words, "word binary, ids array<int>").coalesce(2)
    assert (
        words_df.filter(encoding.encode_word(col("word")) != col("ids")).collect() == []
    )


def test_vocabulary_entry_unreachable_by_merges_encodes_to_one_token(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"z" * 300: 257,
    }
    rows = list(enumerate(["abc", "abcd", "z" * 300]))
    actual = BytePairEncoding(ranks).encode(documents(spark, rows)).collect()
    assert actual == [(0, [256]), (1, [97, 98, 99, 100]), (2, [257])]
    assert actual == [(doc_id, reference_encoder(ranks)(text)) for doc_id, text in rows]


def test_word_boundaries_match_tiktoken_for_all_alphanumerics(spark, encoding):
    # The contraction is one token after a letter or number, but is split after a symbol.
    encode = reference_encoder()
    split = regex.compile(word_pattern()).findall
    is_alphanumeric = regex.compile(r"[\p{L}\p{N}]").match
    texts = [
        f"{char}'s"
        for char in map(chr, range(sys.maxunicode + 1))
        if is_alphanumeric(char)
    ]
    split_contractions = [text for text in texts if encode(text)[-1:] != encode("'s")]
    assert [text for text in texts if split(text)[-1] != "'s"] == split_contractions

    text = " ".join(split_contractions[::50] + texts[::500])
    assert encoding.encode(documents(spark, [(1, text)])).collect() == [
        (1, encode(text))
    ]


def test_rank_ties_merge_leftmost_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aab": 257}
    assert merge_with_heap(b"aaab", ranks) == [256, 97, 98]
    ids_col = BytePairEncoding(ranks).encode_word(lit(b"aaab"))
    assert spark.range(1).select(ids_col).first()[0] == [256, 97, 98]


def test_empty_and_invalid_input(spark, encoding):
    assert encoding.encode(documents(spark, [])).collect() == []
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(encoding.decode(array(lit(10**6)))).collect()
    with pytest.raises(ValueError, match="every single byte"):
        BytePairEncoding({b"a": 0})
