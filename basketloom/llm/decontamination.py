"""Detect benchmark contamination in documents using exact and fuzzy matching."""

import functools
import itertools
import math
import re
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm import documents
from basketloom.llm.distribution import materialize_to_storage, stores_only_result
from basketloom.llm.edit_search import ItemIndex
from basketloom.llm.exact_search import PassageIndex, PhraseIndex
from basketloom.llm.words import split_text_batches

# A shard's index uses roughly 100-200 bytes of memory per character in every task.
SHARD_CHARS = 2_000_000
# Number of text batches a task buffers while it builds and searches each shard's index in turn.
HELD_PORTIONS = 64
PASSAGE_WORDS = 8
WHOLE, PASSAGE, SHORT = range(3)


@stores_only_result
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``origin, item_id, distance, kind`` per match with ``benchmark`` (``item_id, text``).

    Both texts are case-folded and their whitespace is collapsed. A ``WHOLE`` match is a document
    substring whose Levenshtein distance from the full item is at most ``error_rate`` times the
    item's length, rounded down. ``distance`` is the minimum over all substrings.

    If ``passage_words`` is set, partial matches are reported as ``PASSAGE``: an exact n-gram of
    that many words, or a line with at least that many words within its own edit distance threshold.

    Items shorter than ``min_chars`` would give false positives under fuzzy matching. They must
    match exactly on word boundaries and are reported as ``SHORT``. Null and blank items never
    match. Items are deduplicated by text, keeping the smallest id. Documents are scanned once and
    never shuffled. Tasks load the benchmark from shared storage, one shard at a time.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_chars at least 1"
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts = docs.select(documents.origin_key(), documents.unicode_text())
    rate = Fraction(str(error_rate))
    build_index = functools.partial(_ShardIndex, rate, min_chars, passage_words)
    items = materialize_to_storage(
        benchmark.groupBy(documents.unicode_text()).agg(F.min("item_id").alias("id"))
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / SHARD_CHARS
    )
    files = materialize_to_storage(
        items.select(F.col("id").cast("long"), "text").repartition(n_shards)
    ).inputFiles()
    return _search(texts, files, n_shards == 1, build_index).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Report ``doc_id, contaminated, n_items`` and the closest ``item_id, distance`` per document.

    These columns cover ``WHOLE`` matches only. ``SHORT`` matches are weaker evidence and are
    counted separately in ``n_short_items``.
    """
    is_full_match = F.col("kind") == WHOLE
    matches = benchmark_matches(docs, benchmark, **match_options)
    match_stats = matches.groupBy("origin").agg(
        F.min(F.when(is_full_match, F.struct("distance", "item_id"))).alias("closest"),
        F.count_if(is_full_match).alias("n"),
        F.count_if(F.col("kind") == SHORT).alias("n_short"),
    )
    n_items = F.coalesce("n", F.lit(0))
    return (
        docs.select(documents.origin_key())
        .join(match_stats, "origin", "left")
        .select(
            "origin.doc_id",
            (n_items > 0).alias("contaminated"),
            n_items.alias("n_items"),
            "closest.item_id",
            "closest.distance",
            F.coalesce("n_short", F.lit(0)).alias("n_short_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = PASSAGE_WORDS,
    short_items: bool = False,
    **match_options,
) -> DataFrame:
    """Drop documents that match a benchmark item or a passage of one.

    Passage matching catches fragments left by upstream cleaning. Short items may be common words,
    so they only cause a document to be dropped when ``short_items`` is set.
    """
    matches = benchmark_matches(
        docs, benchmark, passage_words=passage_words, **match_options
    )
    if not short_items:
        matches = matches.filter(F.col("kind") != SHORT)
    keyed_docs = documents.wrap_in_struct(docs, documents.origin_key())
    return keyed_docs.join(matches.select("origin"), "origin", "left_anti").select(
        "doc.*"
    )


def normalised(text: str) -> str:
    """Case-fold ``text`` and collapse its whitespace for comparison."""
    return " ".join(text.casefold().split())


class _ShardIndex:
    """Exact and fuzzy search indexes for one shard of ``item_id, text`` pairs."""

    def __init__(
        self,
        error_rate: Fraction,
        min_chars: int,
        passage_words: int | None,
        shard: list[tuple],
    ) -> None:
        self._ids = pa.array([item_id for item_id, _ in shard], pa.int64())
        items = [normalised(text) for _, text in shard]
        patterns = [(item, item_idx, WHOLE) for item_idx, item in enumerate(items)]
        short_texts = [item if len(item) < min_chars else "" for item in items]
        self._exact = {SHORT: PhraseIndex(short_texts)}
        if passage_words:
            self._exact[PASSAGE] = PassageIndex(items, passage_words)
            patterns += [
                (line, item_idx, PASSAGE)
                for item_idx, (_, text) in enumerate(shard)
                for line in map(normalised, text.split("\n"))
                if len(line.split()) >= passage_words and line != items[item_idx]
            ]
        self._patterns = [
            pattern for pattern in patterns if len(pattern[0]) >= min_chars
        ]
        texts = [text for text, _, _ in self._patterns]
        self._near = (
            ItemIndex(texts, [int(error_rate * len(text)) for text in texts])
            if texts
            else None
        )

    def matches(self, origins: pa.Array, texts: list[str]) -> pa.RecordBatch:
        """Search normalised ``texts`` and return ``origin, item_id, distance, kind`` per match."""
        hits = []
        for row, pattern_idx, distance in (
            self._near.search(texts) if self._near else ()
        ):
            _, item_idx, kind = self._patterns[pattern_idx]
            hits.append((row, item_idx, distance, kind))
        for kind, index in self._exact.items():
            hits += [(row, item_idx, 0, kind) for row, item_idx in index.search(texts)]
        rows, item_indices, distances, kinds = np.array(hits, np.int64).reshape(-1, 4).T
        columns = [origins.take(rows), self._ids.take(item_indices), distances, kinds]
        return pa.record_batch(columns, ["origin", "item_id", "distance", "kind"])


def _items(files: list[str]) -> Iterator[tuple]:
    """Yield ``id, text`` pairs from Parquet files given as Hadoop-style URIs."""
    for uri in files:
        file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        with file_system.open_input_file(path) as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        yield from zip(table["id"].to_pylist(), table["text"].to_pylist())


def _iter_shards(files: list[str]) -> Iterator[list[tuple]]:
    """Yield shards of at most ``SHARD_CHARS`` characters. An oversized item gets its own shard."""
    shard, remaining_chars = [], SHARD_CHARS
    for item_id, text in _items(files):
        if shard and len(text) > remaining_chars:
            yield shard
            shard, remaining_chars = [], SHARD_CHARS
        shard.append((item_id, text))
        remaining_chars -= len(text)
    yield shard


def _search(
    texts: DataFrame, files: list[str], single_shard: bool, build_index: Callable
) -> DataFrame:
    def search_shards(text_batches):
        for shard in _iter_shards(files):
            yield from itertools.starmap(build_index(shard).matches, text_batches)

    def search_partition(batches):
        text_batches = (
            (batch["origin"], list(map(normalised, batch["text"].to_pylist())))
            for batch in split_text_batches(batches)
        )
        if single_shard:
            yield from search_shards(text_batches)
        else:
            while buffered_batches := list(
                itertools.islice(text_batches, HELD_PORTIONS)
            ):
                yield from search_shards(buffered_batches)

    schema = f"origin {documents.ORIGIN_TYPE}, item_id long, distance long, kind long"
    return texts.mapInArrow(search_partition, schema)
