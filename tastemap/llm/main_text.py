"""Extract the main text of web pages by detecting boilerplate shared across a host's pages.

Each page is tokenized into a stream of tags and words. A host's streams are concatenated, and a
suffix array finds the long substrings that occur on many distinct pages: the host's template.
Blocks covered by the template are removed, and runs of unique blocks are kept.

Repetition cannot detect boilerplate that differs on every page, such as reader comments, and does
not work for single-page hosts. The page's own markup is therefore also used where available.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.joins import prepare_skew_join
from tastemap.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    find_run_starts,
    hash_word_windows,
    hash_words,
)
from tastemap.llm.html_blocks import TextBlock, HtmlBlockParser, Zone
from tastemap.llm.suffix_array import sorted_substrings
from tastemap.llm.tables import broadcast_if_small, deduplicate_by_key
from tastemap.sources.workspace import materialize, spread

# Minimum fraction of a block's words the template must cover for it to count as boilerplate.
MIN_TEMPLATE_COVERAGE = 0.8
MIN_PAGES_PER_SHARD = 64


class TemplateRule(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a substring."""

    min_pages: int
    min_share: float


# Text marked up as an article uses stricter thresholds, since articles quote each other.
DEFAULT_TEMPLATE_RULE = TemplateRule(min_pages=2, min_share=0.1)
ARTICLE_TEMPLATE_RULE = TemplateRule(min_pages=5, min_share=0.8)
# A site section's template covers a small fraction of a large host, so this count always suffices.
PAGE_COUNT_THRESHOLD = 100


class _Tokens(NamedTuple):
    """Tokens for a batch of pages. Even ``parts`` values denote block markup, odd ones text."""

    blocks: list[list[TextBlock]]
    parts: np.ndarray
    pages: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, pages: pa.Array, parser: HtmlBlockParser) -> "_Tokens":
        blocks = [parser.blocks(page or "") for page in pages.to_pylist()]
        strings = [string for page in blocks for block in page for string in block[:2]]
        parts, hashes = hash_words(pa.array(strings, pa.string()))
        block_to_page = np.repeat(
            np.arange(len(blocks)), [len(page) for page in blocks]
        )
        return cls(blocks, parts, block_to_page[parts >> 1], hashes.astype(np.uint32))

    def unmarked(self) -> np.ndarray:
        """Return a mask of the word tokens outside the chrome and article zones."""
        zones = np.array(
            [block.zone for page in self.blocks for block in page], np.int8
        )
        is_unmarked = (zones != Zone.CHROME) & (zones != Zone.ARTICLE)
        return is_unmarked[self.parts >> 1] & (self.parts & 1 == 1)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    default_rule: TemplateRule = DEFAULT_TEMPLATE_RULE,
    article_rule: TemplateRule = ARTICLE_TEMPLATE_RULE,
    shard_bytes: int = 1 << 21,
    page_count_threshold: int = PAGE_COUNT_THRESHOLD,
) -> DataFrame:
    """Extract ``text``, ``n_chars`` and ``n_template_blocks`` from ``page_id, url, html`` rows.

    Blocks are kept or removed whole, and joined with a blank line. Template substrings must be at
    least ``min_tokens`` tokens long. If the template covers every candidate block, as with
    near-duplicate pages, all of them are kept. Large hosts are hash-partitioned into shards of
    about ``shard_bytes``, and the per-shard counts are summed. Outside articles, a substring on at
    least ``page_count_threshold`` distinct pages is part of the template regardless of host size.

    Null HTML produces empty text. Pages whose URL has no host are classified by markup alone.
    Duplicate pages are counted once. Rows with a null id are dropped, and duplicate ids keep the
    row with the greatest HTML. Pages are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    host_key = F.when(hostname != "", F.xxhash64(F.lower(hostname))).otherwise(
        F.xxhash64("page_id")
    )
    pages = spread(deduplicate_by_key(pages, "page_id", "html", "url")).withColumn(
        "host", host_key
    )

    shard_counts = _find_frequent_substrings(
        pages, min_tokens, default_rule.min_share, shard_bytes, page_count_threshold
    )
    templates = _find_templates(
        materialize(shard_counts), default_rule, article_rule, page_count_threshold
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser = HtmlBlockParser()
        for batch in rebatch_by_bytes(batches, "html"):
            tokens = _Tokens.of(batch["html"], parser)
            windows = hash_word_windows(tokens.pages, tokens.symbols, min_tokens)
            section_flags, default_flags, article_flags = (
                _flag_template_blocks(tokens, *windows, batch[rule], min_tokens)
                for rule in ("in_section", "anywhere", "in_article")
            )
            texts = list(
                map(
                    _select_content_text,
                    tokens.blocks,
                    section_flags,
                    default_flags,
                    article_flags,
                )
            )
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(texts, pa.string()),
                    "n_chars": list(map(len, texts)),
                    "n_template_blocks": list(map(sum, section_flags)),
                }
            )

    schema = (
        "page_id long, url string, text string, n_chars long, n_template_blocks long"
    )
    return pages.join(templates, "host", "left").mapInArrow(extract_partition, schema)


def _find_frequent_substrings(
    pages: DataFrame,
    min_tokens: int,
    min_share: float,
    shard_bytes: int,
    page_count_threshold: int,
) -> DataFrame:
    """Return ``n_pages`` and the frequent ``substrings`` with their ``counts`` per host shard.

    Each shard uses half of ``min_share`` as its threshold, since it is a random sample of the
    host's pages. A second row, flagged ``is_unmarked``, lists every substring of unmarked text
    however rare, since the ``page_count_threshold`` pages could each land in a different shard.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser, seen = HtmlBlockParser(), set()
        for batch in rebatch_by_bytes(batches, "html"):
            tokens = _Tokens.of(batch["html"], parser)
            page_boundaries = np.searchsorted(tokens.pages, np.arange(1, len(batch)))
            streams = [
                stream.tobytes() for stream in np.split(tokens.symbols, page_boundaries)
            ]
            is_large_host = batch["n_pages"].to_numpy() >= page_count_threshold
            unmarked = np.split(
                tokens.unmarked() & is_large_host[tokens.pages], page_boundaries
            )
            masks = [mask.tobytes() for mask in unmarked]
            digests = list(map(xxhash.xxh3_64_intdigest, streams))
            row_by_key = {
                key: row
                for row, key in enumerate(zip(batch["host"].to_pylist(), digests))
            }
            unseen_rows = pa.array(
                [row for key, row in row_by_key.items() if key not in seen], pa.int64()
            )
            seen.update(row_by_key)
            shards = [
                digest % n for digest, n in zip(digests, batch["n_shards"].to_pylist())
            ]
            columns = {
                "host": batch["host"],
                "shard": shards,
                "stream": streams,
                "mask": masks,
            }
            yield pa.record_batch(columns).take(unseen_rows)

    def count_shard_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mask_by_stream = {}
        for batch in batches:
            for stream, mask in zip(
                batch["stream"].to_pylist(), batch["mask"].to_pylist()
            ):
                mask_by_stream[stream] = max(mask, mask_by_stream.get(stream, b""))
            host = batch["host"][:1]
        substrings, counts = _count_substring_pages(
            list(mask_by_stream), min_tokens, min_share / 2
        )
        names = ["host", "n_pages", "is_unmarked", "substrings", "counts"]
        yield pa.record_batch(
            [host, [len(mask_by_stream)], [False], [substrings], [counts]], names
        )
        substrings, counts = _count_unmarked_substrings(mask_by_stream, min_tokens)
        yield pa.record_batch([host, [0], [True], [substrings], [counts]], names)

    n_shards_by_size = F.ceil(F.sum(F.octet_length("html")) / shard_bytes)
    n_shards = F.greatest(
        F.least(n_shards_by_size, F.ceil(F.count("*") / MIN_PAGES_PER_SHARD)), F.lit(1)
    )
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("n_pages"), n_shards.alias("n_shards")
    )
    hosts = materialize(hosts.filter(F.col("n_pages") > 1))
    host_pages = pages.join(broadcast_if_small(hosts), "host").select(
        *hosts.columns, "html"
    )
    tokenized = host_pages.mapInArrow(
        tokenize_partition, "host long, shard long, stream binary, mask binary"
    )
    schema = "host long, n_pages long, is_unmarked boolean, substrings array<long>, counts array<long>"
    return tokenized.groupBy("host", "shard").applyInArrow(
        count_shard_substrings, schema
    )


def _count_substring_pages(
    streams: list[bytes], length: int, min_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and page counts of substrings shared by at least ``min_share`` of the pages."""
    symbols = np.frombuffer(b"".join(streams), np.uint32)
    sizes = [len(stream) // symbols.itemsize for stream in streams]
    dense_ids = pa.array(symbols).dictionary_encode().indices.to_numpy()
    starts, is_repeat = sorted_substrings(dense_ids, lengths_to_offsets(sizes), length)
    has_duplicate = is_repeat | np.roll(is_repeat, -1)
    starts = starts[has_duplicate]
    is_group_start = ~is_repeat[has_duplicate]
    pages = np.repeat(np.arange(len(streams)), sizes)[starts]
    group_page_keys = np.sort((np.cumsum(is_group_start) - 1) * len(streams) + pages)
    counts = np.bincount(
        group_page_keys[find_run_starts(group_page_keys)] // len(streams)
    )
    is_frequent = counts >= max(2, min_share * len(streams))
    positions = (starts[is_group_start][is_frequent, None] + np.arange(length)).ravel()
    _, hashes = hash_word_windows(
        np.arange(len(positions)) // length, symbols[positions], length
    )
    return hashes.view(np.int64), counts[is_frequent]


def _count_unmarked_substrings(
    mask_by_stream: dict[bytes, bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and page counts of all substrings that contain an unmarked token."""
    symbols = np.frombuffer(b"".join(mask_by_stream), np.uint32)
    pages = np.repeat(
        np.arange(len(mask_by_stream)), list(map(len, mask_by_stream.values()))
    )
    mask_prefix_sum = lengths_to_offsets(
        np.frombuffer(b"".join(mask_by_stream.values()), bool)
    )
    starts, hashes = hash_word_windows(pages, symbols, length)
    has_unmarked = mask_prefix_sum[starts + length] > mask_prefix_sum[starts]
    hashes = hashes[has_unmarked].view(np.int64)
    pages = pages[starts[has_unmarked]]
    sort_order = np.argsort(hashes, kind="stable")
    distinct_indices = sort_order[
        find_run_starts(hashes[sort_order], pages[sort_order])
    ]
    return np.unique(hashes[distinct_indices], return_counts=True)


def _find_templates(
    shard_counts: DataFrame,
    default_rule: TemplateRule,
    article_rule: TemplateRule,
    page_count_threshold: int,
) -> DataFrame:
    """Sum counts across each host's shards and collect the substrings that satisfy each rule."""
    host_totals = shard_counts.groupBy("host").agg(F.sum("n_pages").alias("n_pages"))
    exploded = shard_counts.select(
        "host", "is_unmarked", F.inline(F.arrays_zip("substrings", "counts"))
    )
    substring_counts = exploded.groupBy("host", "substrings").agg(
        F.sum(F.when(~F.col("is_unmarked"), F.col("counts"))).alias("n"),
        (
            F.sum(F.when(F.col("is_unmarked"), F.col("counts"))) >= page_count_threshold
        ).alias("on_many"),
    )
    substring_counts = substring_counts.filter(
        F.col("n").isNotNull() | F.col("on_many")
    )

    def collect_matches(rule: TemplateRule, always_include: Column | bool = False):
        meets_threshold = F.col("n") >= F.greatest(
            F.lit(rule.min_pages), rule.min_share * F.col("n_pages")
        )
        return F.collect_list(
            F.when(meets_threshold | always_include, F.col("substrings"))
        )

    by_host = substring_counts.join(prepare_skew_join(host_totals), "host").groupBy(
        "host"
    )
    templates = materialize(
        by_host.agg(
            collect_matches(default_rule, F.col("on_many")).alias("in_section"),
            collect_matches(default_rule).alias("anywhere"),
            collect_matches(article_rule).alias("in_article"),
        )
    )
    size = F.sum(1 + F.size("in_section") + F.size("anywhere") + F.size("in_article"))
    return broadcast_if_small(templates, templates.agg(size).first()[0] or 0)


def _flag_template_blocks(
    tokens: _Tokens,
    starts: np.ndarray,
    window_hashes: np.ndarray,
    templates: pa.Array,
    length: int,
) -> list[list[bool]]:
    """Flag the blocks of each page that are covered by that page's template substrings."""
    page_indices = np.repeat(
        np.arange(len(templates)), templates.value_lengths().fill_null(0).to_numpy()
    )
    template_keys = pa.array(templates.flatten().to_numpy() + page_indices)
    matches = pc.is_in(
        pa.array(window_hashes.view(np.int64) + tokens.pages[starts]), template_keys
    )
    match_starts = starts[matches.to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(tokens.parts), bool)
    for offset in range(length):
        covered[match_starts + offset] = True

    page_offsets = lengths_to_offsets([len(page) for page in tokens.blocks])
    n_words = np.bincount(tokens.parts, minlength=2 * page_offsets[-1])[1::2]
    n_covered = np.bincount(tokens.parts[covered], minlength=2 * page_offsets[-1])[1::2]
    is_template = (
        (n_words > 0) & (n_covered >= MIN_TEMPLATE_COVERAGE * n_words)
    ).tolist()
    return [
        is_template[start:end] for start, end in zip(page_offsets, page_offsets[1:])
    ]


def _select_content_text(
    blocks: list[TextBlock], sectional: list[bool], weak: list[bool], strong: list[bool]
) -> str:
    """Join the non-template blocks of the top-priority zone, or all its blocks if none remain."""
    zone = max(Zone.UNMARKED, *(block.zone for block in blocks))
    for flags in (strong,) if zone == Zone.ARTICLE else (sectional, weak, strong):
        if texts := [
            b.text
            for b, is_template in zip(blocks, flags)
            if b.zone == zone and not is_template
        ]:
            return "\n\n".join(texts)
    return "\n\n".join(block.text for block in blocks if block.zone == zone)
