import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import queries, repeats
from tastemap.llm.suffix_array import build_suffix_array
from tastemap.sources.tables import table_path
from tests.llm.corpus import deduplicate_by_id, documents, odd_rows, generate_text
from tests.support import rows, sample_data


def brute_force(input_rows, min_length):
    """Yield the ID, byte length, removed spans and remaining bytes of each document."""
    bodies = {
        i: (row[1] or "").encode() for i, row in deduplicate_by_id(input_rows).items()
    }
    substrings = {
        i: [
            body[start : start + min_length]
            for start in range(len(body) - min_length + 1)
        ]
        for i, body in bodies.items()
    }
    counts = Counter(
        s for doc_substrings in substrings.values() for s in doc_substrings
    )
    for i, body in sorted(bodies.items()):
        repeat_mask = bytearray(len(body))
        for start, substring in enumerate(substrings[i]):
            if counts[substring] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_repeated in zip(body, repeat_mask) if not is_repeated
        )
        yield i, len(body), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2**31]), max_size=150), st.integers(1, 160)
)
def test_suffix_array_is_sorted_by_prefix(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("group_bytes", [1 << 21, 2000])
def test_span_removal_matches_brute_force(spark, group_bytes):
    base_text = generate_text(1, 300).replace("é", "e")
    texts = [
        base_text[:199],
        base_text[:199],
        "<" + base_text[300:500] + ">",
        "(" + base_text[300:500] + ")",
    ]
    texts += [
        base_text[600:700],
        base_text[700:800],
        base_text[600:800],
        "a" * 200,
        "b" * 201,
        "ab" * 40_000,
    ]
    texts += [f"{generate_text(2, 50)} {generate_text(3, 20)} {generate_text(2, 50)}"]
    texts += ["€" + generate_text(4, 60), "Ь" + generate_text(4, 60)]
    texts += [
        generate_text(10 + i, i)
        + base_text[900 + i : 1300 - 2 * i]
        + generate_text(99 + i, 9)
        for i in range(80)
    ]
    texts += [
        generate_text(5, 9000),
        generate_text(5, 9000).replace("kakaka", "edited"),
        *[generate_text(6, 70)] * 30,
    ]
    input_rows = [*enumerate(texts), *odd_rows(1000)]
    cleaned = repeats.remove_repeated_spans(
        documents(spark, input_rows), 200, group_bytes
    )
    assert rows(cleaned) == list(brute_force(input_rows, 200))


def test_span_removal_on_short_strings_over_binary_alphabet(spark):
    rng = random.Random(0)
    input_rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)
    ]
    cleaned = repeats.remove_repeated_spans(documents(spark, input_rows), 14)
    assert rows(cleaned) == list(brute_force(input_rows, 14))


def test_removal_report_matches_brute_force_on_sample_documents(spark):
    data_dir = sample_data("sf0.001")
    table = pq.read_table(table_path(data_dir, "documents"))
    input_rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert rows(queries.repeat_removal_report(spark, data_dir)) == [
        (i, n, n - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for i, n, spans, remaining in brute_force(input_rows, 200)
    ]


def test_handles_empty_input(spark):
    assert repeats.remove_repeated_spans(documents(spark, [])).isEmpty()
