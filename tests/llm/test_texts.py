import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.texts import WORD_PATTERN, iter_text_blocks, split_words

TEXTS = st.lists(st.none() | st.text("ab \t\né 🙂", max_size=30), max_size=12)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_word_pattern(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.distinct.take(words.which).to_pylist() == sum(expected, [])


def test_blocks_preserve_row_order_and_stay_near_target_size():
    texts = [None, "", "x" * 5000, *(["y" * 72] * 40)]
    batches = [
        pa.record_batch({"text": pa.array(texts[i : i + 7], pa.string())})
        for i in range(0, 49, 7)
    ]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 1000)]
    assert sum(blocks, []) == texts
    assert max(map(len, blocks)) == 5
