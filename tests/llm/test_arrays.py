import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemap.llm import arrays
from tests.llm.corpus import words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=40), min_size=2)
)
def test_word_hashes_match_iff_words_are_equal(texts):
    row_indices, hashes = arrays.hash_words(pa.array(texts, pa.string()).slice(1))
    expected = [
        (row, word) for row, text in enumerate(texts[1:]) for word in words(text)
    ]
    assert row_indices.tolist() == [row for row, _ in expected]
    expected_words = [word for _, word in expected]
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_rebatch_by_bytes_preserves_rows_and_order():
    batch = pa.record_batch({"text": [None, "a" * 5000, "", *["b" * 100] * 50]})
    chunks = list(arrays.rebatch_by_bytes([batch, batch.slice(0, 0)], size=1000))
    assert len(chunks) > 5
    assert pa.concat_batches(chunks).equals(batch)


def test_xxhash64_of_longs_matches_spark(spark):
    expected = (
        spark.range(-3, 4).select(F.xxhash64("id", F.col("id") * 2**60)).collect()
    )
    ids = np.arange(-3, 4)
    assert arrays.xxhash64(ids, ids * 2**60).tolist() == [row[0] for row in expected]
