from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tillwise.llm.piece_chunks import SPACE_MARKER, Chunker
from tillwise.llm.queries import PIECE_MODEL
from tillwise.llm.tokenizer_files import read_vocabulary

TEXTS = st.none() | st.text() | st.text(f"ab {SPACE_MARKER}\t\n\0\xa0é")


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def chunk_texts(chunker: Chunker, texts: list[str | None]) -> list[list[str]]:
    chunks, offsets = chunker.cut(pa.array(texts, pa.string()))
    return [chunks[start:end].to_pylist() for start, end in pairwise(offsets)]


def test_splits_text_into_words_with_leading_space_markers(processor):
    assert chunk_texts(
        Chunker.of(processor), ["a  b ", None, "", f"c{SPACE_MARKER}d\ne", " "]
    ) == [[" a", "  b", " "], [], [], [" c", " d\ne"], ["  "]]


@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1))
@example(texts=["".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))])
def test_skipping_identity_normaliser_does_not_change_chunks(processor, texts):
    assert chunk_texts(Chunker(None), texts) == chunk_texts(Chunker(processor), texts)


def test_normaliser_is_skipped_only_when_limited_to_escaping_spaces(processor):
    assert Chunker.of(processor).normaliser is None
    space_options = {"add_dummy_prefix": True, "escape_whitespaces": True}
    nfkc_normaliser = SentencePieceNormalizer(
        rule_name="nfkc", remove_extra_whitespaces=False, **space_options
    )
    whitespace_normaliser = SentencePieceNormalizer(
        rule_name="identity", remove_extra_whitespaces=True, **space_options
    )
    assert chunk_texts(Chunker.of(nfkc_normaliser), ["ﬁ  b"]) == [[" fi", "  b"]]
    assert chunk_texts(Chunker.of(whitespace_normaliser), ["ﬁ  b"]) == [[" ﬁ", " b"]]
