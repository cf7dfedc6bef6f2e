import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from eventlayers.llm import tokenizing
from eventlayers.llm.arrays import Words
from eventlayers.llm.tokenizing import Vocabulary
from tests.llm.corpora import split_words

FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0 　'.,1sAéΣİ漢😀́",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


def encode_to_lists(
    vocabulary: Vocabulary, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:], end_id)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding_across_cache_evictions(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    vocabulary = Vocabulary.load(name)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        assert encode_to_lists(vocabulary, texts, 2) == [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts
        ]

    assert_encodings_match()


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(
    tmp_path, vocabulary
):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    modified_vocabulary = Vocabulary.load("byte_bpe_50k.json", str(tmp_path))
    text = "one\ntwo three"
    assert modified_vocabulary.version != vocabulary.version
    assert encode_to_lists(modified_vocabulary, [text]) == [tokenizer.encode(text).ids]


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts))
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.column().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes().tolist())))
        == len(set(expected))
        == len(set(words.hashes().tolist()))
    )
