import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm.text import Words, translate_bytes
from reelwise.llm.tokens import TextEncoder
from tests.llm.corpus import words

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff",
    *"aZ9.,'é×÷漢🙂«—_@[`{",
    *["  ", "\n\n", "'s", "'ll", " the", "word", "<|endoftext|>", "<|", "|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids = encoder.encode(pa.array(texts, pa.string()))
    actual = [
        ids.values[ids.bounds[i] : ids.bounds[i + 1]].tolist() for i in range(len(ids))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters(encoders):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(encoders[1].pre_tokenizer.pre_tokenize_str(letters)) == 1


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    vocab, word_ids = Words.of(
        translate_bytes(pa.array(["skipped", *texts])[1:])
    ).numbered()
    decoded = [vocab[word_id].as_py().decode() for word_id in word_ids.values]
    actual = [
        decoded[word_ids.bounds[i] : word_ids.bounds[i + 1]] for i in range(len(texts))
    ]
    assert actual == list(map(words, texts))
