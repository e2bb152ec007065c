import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm.words import Words, iter_text_slices, window_hashes
from tests.llm import brute_force

texts = st.lists(st.none() | st.text("aAbé\x00😀 \n\t ", max_size=40), max_size=8)


@settings(deadline=None)
@given(texts, st.integers(0, 3), st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, offset, window_size):
    words = Words.of(pa.array(texts, pa.string())[offset:]).lowered()
    expected_words = [
        brute_force.words(brute_force.lowered(text)) for text in texts[offset:]
    ]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected_words]
    hashes = window_hashes(words.hashes(), window_size)[
        words.window_starts(window_size)
    ].tolist()
    windows = [
        window
        for doc_words in expected_words
        for window in brute_force.sliding_windows(doc_words, window_size)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(np.unique(Words.of(pa.array(variants)).hashes())) == 100


def test_slices_are_bounded_and_do_not_split_texts():
    input_texts = ["a" * 30, None, "b" * 500, "", *["c" * 40] * 9]
    slices = [
        text_slice.to_pylist()
        for text_slice in iter_text_slices(pa.array(input_texts), 100)
    ]
    assert [text for text_slice in slices for text in text_slice] == input_texts
    assert max(map(len, slices)) <= 4
