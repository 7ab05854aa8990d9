import random
from collections import Counter, defaultdict

import pytest

from marketmesh.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from marketmesh.session import settings
from tests.llm.corpus import documents, lower_ascii, make_edge_case_corpus

LONG_LINE = "This line of boilerplate is long enough to count."


def brute_force(rows, min_length=40, min_documents=5):
    def normalise(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalise(line)] - {None}
        is_duplicate = (
            len(normalise(line)) >= min_length and len(doc_ids) >= min_documents
        )
        return not is_duplicate or doc_id in (None, max(doc_ids))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_line_dedup_matches_brute_force(spark, batch_rows):
    rng = random.Random(5)
    lines = [
        LONG_LINE,
        f" \t{LONG_LINE.upper()}\r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ] * 6
    lines += [f"{LONG_LINE} {i}" for i in range(60)]
    rows = [
        (500 + i, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for i in range(70)
    ]
    rows += [
        *make_edge_case_corpus(seed=5, longest=500),
        *rows[:9],
        (None, LONG_LINE),
        (-99, LONG_LINE),
    ]
    rows.append((-2, "\n".join(rng.choices(lines, k=10 * batch_rows))))
    docs_df = documents(spark, rows, "keep", "doc", "position")
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, spark_conf):
        deduped_df = apply_bitmaps(
            docs_df, build_keep_bitmaps(docs_df), count_as="lost"
        )
        actual = deduped_df.select("doc_id", "text", "lost").collect()
    assert deduped_df.columns == [*docs_df.columns, "lost"]
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows))


def test_bitmaps_store_keep_drop_run_boundaries(spark):
    rows = [
        (1, f"a\nb\n{LONG_LINE}\n{LONG_LINE}\nc\n{LONG_LINE}"),
        (2, f"{LONG_LINE}\n{LONG_LINE}"),
        (3, "a\nb"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows), min_documents=2)
    assert bitmaps_df.select("doc_id", "keep").collect() == [(1, [2, 4, 5, 6])]


def test_texts_with_same_doc_id_drop_only_their_own_duplicate_lines(spark):
    rows = [
        (1, f"{LONG_LINE}\na"),
        (1, f"b\n{LONG_LINE}\nc"),
        (1, "d"),
        (1, None),
        (2, LONG_LINE),
    ]
    docs_df = documents(spark, rows, "text_hash")
    deduped_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_documents=2), count_as="lost"
    )
    actual = deduped_df.select("doc_id", "text", "lost").collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows, min_documents=2))


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect() == []
