import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from marketmesh.llm import simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    generate_prose,
    split_words,
)
from tests.llm.test_components import reference_components


def reference_fingerprint(text, shingle_size=3) -> int:
    words = split_words(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def reference_groups(fingerprints: dict[int, int], max_distance=3) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    original = generate_prose(rng, 400)
    near_duplicates = [
        f"{original} {generate_prose(rng, rng.randint(0, 12))}" for _ in range(80)
    ]
    return [
        *make_edge_case_corpus(seed=6),
        *enumerate(near_duplicates + [original.title()] * 30, 1_000),
    ]


def test_groups_match_brute_force(spark, rows, tiny_pieces):
    docs_df = documents(
        spark, [*rows, (None, "")], "fingerprint", "component_id", "first_id"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints)
    expected = [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in rows]
    expected.append(
        (None, 0, min(doc_id for doc_id, value in fingerprints.items() if value == 0))
    )
    actual = simhash.near_duplicate_groups(docs_df).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter(expected)
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "max_distance, list_size, side",
    [(3, 2_048, 4), (3, 1, 256), (3, 0, 4), (0, 1, 4), (6, 1, 8)],
)
def test_groups_match_brute_force_across_index_layouts(
    spark, monkeypatch, max_distance, list_size, side
):
    monkeypatch.setattr(simhash, "LIST_SIZE", list_size)
    monkeypatch.setattr(simhash, "MIN_TILE_SIDE", side)
    rng, fingerprints = random.Random(7), []
    # Generate pairs that differ in every subset of bytes. Some share low bytes to skew the index.
    for byte_mask in range(256):
        value = rng.getrandbits(64) & rng.choice([-1, -1 << 16])
        flip_mask = sum(
            1 << 8 * byte + rng.randrange(8)
            for byte in range(8)
            if byte_mask >> byte & 1
        )
        fingerprints += [value, value ^ flip_mask, value ^ 0x7F << 8 * rng.randrange(8)]
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    ).coalesce(2)
    actual_df = simhash.fingerprint_groups(fingerprints_df, max_distance).select(
        "doc_id", "component_id"
    )
    assert dict(actual_df.collect()) == reference_groups(
        dict(enumerate(fingerprints)), max_distance
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, rows):
    expected_ids = set(
        reference_groups(
            {doc_id: reference_fingerprint(text) for doc_id, text in rows}
        ).values()
    )
    actual = simhash.drop_near_duplicates(
        documents(spark, rows, "doc", "copy")
    ).collect()
    assert sorted(actual) == [
        (doc_id, dict(rows)[doc_id], "extra", "extra")
        for doc_id in sorted(expected_ids)
    ]


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
