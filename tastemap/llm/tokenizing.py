"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemap.llm.arrays import rebatch_by_bytes, flatten_bytes, lengths_to_offsets
from tastemap.sources.workspace import spread

ID_BYTES = 4
CACHE_BYTES = 48 << 20

# Latin letters plus trailing punctuation. Most distinct words differ only in punctuation and case.
LETTERS = "".join(filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256))))
PLAIN_WORD = f"^(?P<letters>[{LETTERS}]+)(?P<marks>[.,;:!?#$%&*]*)$"
# Per-word encoding is enabled only if it matches whole-text encoding on this string.
PROBE = f" One  two,\n\n3\tFOUR?!\r\n\x0b's\x0c. Éß;: five#$%&*. {LETTERS} "


class _TokenCache:
    """Caches token ids by string. When full, keeps the oldest half, likely the most frequent."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, strings: pa.Array) -> pa.Array:
        if self._strings.nbytes + self._ids.nbytes > CACHE_BYTES:
            half = len(self._strings) // 2
            self._strings, self._ids = self._strings[:half], self._ids[:half]
        dict_array = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = [
            _pack_token_ids(self._encode(string))
            for string in misses.to_numpy(zero_copy_only=False)
        ]
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, caching per word when that is equivalent."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = str.maketrans(
            {letter: self._prepared(letter) for letter in LETTERS}
        )
        self._letters, self._others = _TokenCache(self._encode_letters), _TokenCache(
            self._encode
        )
        self._by_word = [_pack_token_ids(self._encode(PROBE))] == self._encode_words(
            pa.array([PROBE])
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        texts = texts.cast(pa.string()).fill_null("")
        if self._by_word:
            return self._encode_words(texts)
        return [_pack_token_ids(self._encode(text)) for text in texts.to_pylist()]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, PLAIN_WORD).flatten()
        letter_ids = self._letters.ids_of(pc.ascii_lower(letters.fill_null("")))
        other_ids = self._others.ids_of(pc.coalesce(punctuation, words.dictionary))
        ids = pc.binary_join_element_wise(letter_ids, other_ids, b"").cast(
            pa.large_binary()
        )
        data, offsets = flatten_bytes(ids.take(words.indices))
        bounds = offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())]
        return [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_letters(self, letters: str) -> list[int]:
        """Encode a run of letters directly with the tokenizer model, as it needs no splitting."""
        return [
            token.id
            for token in self._model.tokenize(letters.translate(self._spelling))
        ]

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` as little-endian 32-bit integers.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, which is read only on the driver.

    Each row is treated as a separate document, even if its id is null or duplicated. Null or empty
    text produces one piece containing only ``eos_id``. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    step = max_length * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for batch in rebatch_by_bytes(batches, size=1 << 22):
            encoded = [
                ids + eos_bytes for ids in state["encoder"].encode(batch["text"])
            ]
            splits = [
                (row, pos)
                for row, ids in enumerate(encoded)
                for pos in range(0, len(ids), step)
            ]
            pieces = pa.array(
                [encoded[row][pos : pos + step] for row, pos in splits], pa.binary()
            )
            rows, starts = np.array(splits).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": (starts // step).astype(np.int32),
                    "start": starts // ID_BYTES,
                    "length": pc.binary_length(pieces).to_numpy().astype(np.int64)
                    // ID_BYTES,
                    "ids": pieces,
                }
            )

    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
