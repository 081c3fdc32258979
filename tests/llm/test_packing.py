import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemap.llm import packing, packing_plan, queries, tokenizing
from tastemap.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, sample_data


def count_valid_sequences(placements, max_length):
    """Assert that each sequence is contiguous and fits max_length, then return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= max_length
    return len(end_offsets)


def count_planned_sequences(histogram, max_length):
    runs = packing_plan.plan_runs(histogram, max_length)
    ranks = sorted((r.length, r.first_rank + n) for r in runs for n in range(r.count))
    assert ranks == [
        (length, n) for length in sorted(histogram) for n in range(histogram[length])
    ]
    placements = [
        (
            r.first_sequence + n // r.per_sequence,
            r.offset + n % r.per_sequence * r.length,
            r.length,
        )
        for r in runs
        for n in range(r.count)
    ]
    return count_valid_sequences(placements, max_length)


def expected_chunks(input_rows, max_length):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc_id, text, *_ in input_rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(deadline=None, max_examples=40)
@given(st.data(), st.sampled_from([1, 7, 30, 301]))
def test_packing_plan_is_valid_for_any_histogram(data, max_length):
    count_planned_sequences(
        data.draw(st.dictionaries(st.integers(1, max_length), st.integers(1, 60))),
        max_length,
    )


def test_patterns_find_optimal_packing_missed_by_best_fit():
    assert (
        count_planned_sequences({51: 600, 27: 600, 22: 600, 38: 500, 31: 1000}, 100)
        == 1100
    )


def test_realistic_histogram_packs_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 50_000).astype(int) % 2048 + 1
    )
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 2048)
        <= 1.001 * lengths.sum() / 2048
    )


def test_pattern_counts_are_optimal():
    patterns = packing_plan.enumerate_packing_patterns(20)
    histogram = np.append(0, np.random.default_rng(1).integers(0, 100, 20))
    pattern_counts = packing_plan.fit_pattern_counts(patterns, histogram)
    residual = histogram - np.bincount(patterns.ravel(), np.repeat(pattern_counts, 3))
    residual[0] = 0
    gains = residual[patterns].sum(axis=1)
    assert (
        pattern_counts.min() >= 0
        and gains.max() < 1e-5
        and abs(gains @ pattern_counts) < 1e-5
    )


def test_rejects_chunk_longer_than_max_length():
    with pytest.raises(ValueError):
        packing_plan.plan_runs({11: 1}, 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    texts = [
        " It's ΟΔΟΣ é ́x\xa0y\x1cz\n\n12 a<|endoftext|>b 日本 ",
        "",
        "\t",
        "x" * 300,
    ]
    texts.append("Über, ÉTÉ!! straße%%% J\u030c. <|ENDOFTEXT|> don't. .Dot a×b")
    for batch in (texts, [generate_text(0, 50)], texts, texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        encoded = encoder.encode(pa.array(batch))
        assert [
            np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded
        ] == expected


def test_edge_case_rows_are_packed_and_assembled_without_loss(spark):
    input_rows = [(i, generate_text(i, i % 40)) for i in range(150)] + odd_rows(1000)
    chunks = tokenizing.tokenize_and_split(
        documents(spark, input_rows), queries.tokenizer_file(), 64
    )
    packed = packing.pack_pieces(with_conflicting_columns(chunks), 64)
    actual = packed.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == Counter(
        expected_chunks(input_rows, 64)
    )
    sequences = dict(rows(packing.assemble_sequences(packed), "sequence_id", "ids"))
    assert count_valid_sequences(
        [(r.sequence_id, r.offset, r.length) for r in actual], 64
    ) == len(sequences)
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in actual
    )


def test_packing_layout_on_sample_documents(spark):
    data_dir = sample_data("sf0.001")
    table = pq.read_table(table_path(data_dir, "documents"))
    chunks = list(
        expected_chunks(
            zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2048
        )
    )
    actual = rows(queries.packing_layout(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    lower_bound = math.ceil(sum(chunk[3] for chunk in chunks) / 2048)
    assert (
        count_valid_sequences([(*row[5:], row[3]) for row in actual], 2048)
        <= lower_bound + 2
    )


def test_handles_empty_input(spark):
    chunks = tokenizing.tokenize_and_split(
        documents(spark, []), queries.tokenizer_file()
    )
    assert packing.pack_pieces(chunks).isEmpty()
