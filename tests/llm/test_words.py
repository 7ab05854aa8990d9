"""Tests that per-word tokenization matches tokenizing each full text independently."""

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmesh.llm.split_pattern import SPLIT_PATTERN
from marketmesh.llm.tokens import Encoder, tokenizer_path
from marketmesh.llm.words import SpacedWords

# Synthetic fragments that exercise the tokenizers' word boundary rules.
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\u00a0\u3000aAé\u0301Σ漢1².,'~",
    " the",
    "'ll",
    "<|endoftext|>",
]
ENDING_IN_WHITE_SPACE = ["one\n\n", "two  ", "", "three \n", "four\n ", "."]

batch_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=30
)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return Encoder(tokenizer_json), reference_tokenizer


@deterministic_settings
@given(texts=batch_strategy)
@example(texts=ENDING_IN_WHITE_SPACE)
def test_token_ids_are_independent_of_other_texts_in_batch(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@deterministic_settings
@given(texts=batch_strategy)
@example(texts=ENDING_IN_WHITE_SPACE)
def test_word_boundaries_preserve_split_pattern_matches(texts):
    find_matches = regex.compile(SPLIT_PATTERN).findall
    spaced_words = SpacedWords(pa.array(texts, pa.string()))
    matches_per_word = [
        find_matches(word.decode()) for word in spaced_words.distinct.to_pylist()
    ]
    actual = spaced_words.expand(pa.array(matches_per_word, pa.list_(pa.string())))
    assert actual.to_pylist() == list(map(find_matches, texts))
