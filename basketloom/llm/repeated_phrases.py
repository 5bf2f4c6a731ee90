"""Remove repeated passages using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so one automaton cannot hold it, and streaming
every document through every shard would be quadratic. Instead passages are sharded by their
anchors, and each part of a document is streamed through the one shard that could match it.
"""

from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.columns import hash_bucket
from basketloom.llm import anchors, documents, hashing
from basketloom.llm.anchors import extract_excerpts, extract_regions
from basketloom.llm.distribution import (
    group_by_shard,
    shard_count,
    skew_join,
    materialize_to_storage,
    stores_only_result,
)
from basketloom.llm.words import Words, cut, split_text_batches

# An automaton uses up to about 100 bytes of memory per byte of passage text.
SHARD_BYTES = 1 << 19
MAX_UNHASHED_WORD_LENGTH = 80


def remove_repeated_phrases(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_words, n_removed, spans, text`` per row.

    A word is removed if it lies in ``window`` consecutive words that also occur elsewhere in the
    input, in the same document or another. All occurrences are removed, including the first.
    ``spans`` holds the removed half-open ranges of word positions, and ``text`` holds the remaining
    words, joined by spaces.

    No words are removed from null, empty or short texts. Duplicate rows count as repeats.
    """
    schema = f"doc_id long, n_words long, n_removed long, spans {documents.SPANS_TYPE}, text binary"
    docs_with_spans = documents.with_spans(docs, repeated_spans(docs, window))
    return docs_with_spans.mapInArrow(_remove_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


@stores_only_result
def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``origin, spans`` for the documents that contain a repeated passage."""
    windows = anchors.Windows(anchors.WordUnits, window)
    digest = F.unhex(F.sha2("text", 256))
    docs_with_regions = anchors.join_regions(
        docs, anchors.recurring_stretches(docs, windows)
    )
    regions = docs_with_regions.mapInArrow(
        lambda batches: extract_regions(batches, windows), anchors.REGION_COLUMNS
    )
    regions = materialize_to_storage(regions.withColumn("region", digest))
    distinct_regions = regions.groupBy("region", "text").agg(
        F.count("*").alias("copies"), F.max("crowding").alias("crowding")
    )
    schema = f"region binary, copies long, crowding long, {anchors.EXCERPT_COLUMNS}"
    excerpts = materialize_to_storage(
        distinct_regions.mapInArrow(
            lambda batches: extract_excerpts(batches, windows), schema
        )
    )
    n_shards = shard_count(
        docs, excerpts.agg(F.sum(F.length("text"))).first()[0], SHARD_BYTES
    )
    # Salt very frequent windows to spread their occurrences across several automata.
    salt = hash_bucket(F.xxhash64("region", "shift"), F.col("crowding"))
    excerpts = excerpts.withColumn(
        "shard", hash_bucket(F.xxhash64("route", salt), n_shards)
    )

    passages = materialize_to_storage(
        _find_repeated_passages(excerpts, window, n_shards)
    )
    matches = (
        group_by_shard(
            passages.select(F.explode("shards").alias("shard"), "text"), n_shards
        )
        .cogroup(
            group_by_shard(
                excerpts.select("shard", "region", "shift", "text"), n_shards
            )
        )
        .applyInArrow(_locate_passages, "region binary, start int, end int")
    )
    region_offsets = regions.select("region", "origin", F.col("start").alias("offset"))
    region_spans = documents.merge_intervals(matches, ["region"])
    return documents.collect_spans(
        skew_join(region_offsets, region_spans, "region", "origin").select(
            "origin",
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )
    )


def _find_repeated_passages(
    excerpts: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return ``text, shards``: runs of repeated windows and the shards that must match them."""

    def find_repeats_in_shard(shard: pa.Table) -> pa.Table:
        words = Words(shard["text"].combine_chunks())
        starts, row_indices = words.window_starts(window)
        window_ids = hashing.exact_window_ids(words.named()[0], window)[starts]
        occurrences = np.bincount(window_ids, np.asarray(shard["copies"])[row_indices])
        is_repeated = occurrences[window_ids] > 1
        starts = starts[is_repeated]
        row_indices = row_indices[is_repeated]
        run_starts = ragged.run_starts(row_indices, starts - np.arange(len(starts)))
        last_word_indices = (
            starts[run_starts] + np.diff(run_starts, append=len(starts)) + window - 2
        )
        texts = cut(
            words.content,
            words.starts[starts[run_starts]],
            words.ends[last_word_indices],
        )
        return pa.table(
            {"text": texts, "shards": shard["shards"].take(row_indices[run_starts])}
        )

    distinct_excerpts = excerpts.groupBy("route", "text").agg(
        F.sum("copies").alias("copies"),
        F.collect_set("shard").cast("array<int>").alias("shards"),
    )
    return group_by_shard(
        distinct_excerpts.withColumn("shard", hash_bucket("route", n_shards)), n_shards
    ).applyInArrow(find_repeats_in_shard, "text binary, shards array<int>")


def _locate_passages(passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    """Build an automaton from one shard's passages and find every match in its excerpts."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages["text"].unique().to_pylist():
        automaton.add_word(_to_search_string(passage), passage.count(b" ") + 1)
    automaton.make_automaton()

    matches = []
    for row, excerpt in enumerate(
        excerpts["text"].to_pylist() if len(automaton) else ()
    ):
        text = _to_search_string(excerpt)
        for last_char_index, n_words in automaton.iter(text):
            end = text.count(" ", 0, last_char_index)
            matches.append((row, end - n_words, end))
    rows, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    offsets = np.asarray(excerpts["shift"])[rows]
    return pa.table(
        {
            "region": excerpts["region"].take(rows),
            "start": offsets + starts,
            "end": offsets + ends,
        }
    )


def _to_search_string(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match.

    Very long words are replaced by their SHA-256 digest to limit the automaton's depth. The digest
    is prefixed with a tab, which cannot occur in a real word.
    """
    if max(map(len, words.split(b" "))) > MAX_UNHASHED_WORD_LENGTH:
        words = b" ".join(
            (
                b"\t" + sha256(word).hexdigest().encode()
                if len(word) > MAX_UNHASHED_WORD_LENGTH
                else word
            )
            for word in words.split(b" ")
        )
    return f" {words.decode('latin-1')} "


def _remove_spans(batches):
    for batch in split_text_batches(batches):
        n_words, n_retained, texts = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.split()
            retained_runs = [
                words[gap] for gap in documents.uncovered_slices(spans, len(words))
            ]
            n_words.append(len(words))
            n_retained.append(sum(map(len, retained_runs)))
            texts.append(b" ".join(b" ".join(run) for run in retained_runs if run))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": np.subtract(n_words, n_retained),
                "spans": batch["spans"],
                "text": texts,
            }
        )
