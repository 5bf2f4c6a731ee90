"""Remove near-duplicate lines with an exact set-similarity join.

The join uses prefix filtering: each line's tokens are sorted by corpus frequency, and lines are
compared only within the posting lists of their few rarest tokens. ``line_sets`` implements the
candidate filters. Pairs that pass them are verified against the original text.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.llm import documents, line_sets, rarity
from basketloom.llm.distribution import (
    filter_by_keys,
    group_by_shard,
    shard_count,
    skew_join,
    materialize_to_storage,
    stores_only_result,
)
from basketloom.llm.words import split_text_batches, to_binary
from basketloom.operators.ranking import add_row_number

LIST_PIECE = 2_000
ENTRIES_PER_SHARD = 100_000
FIRST_TRIALS = 4
SECOND_TRIALS = 256


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from each document.

    Returns ``doc, n_lines, n_removed``, where ``doc`` is the updated input row as a struct.

    Text is split on line feeds, and a line's tokens are its distinct words with A-Z lowercased.
    A line is removed if its Jaccard similarity with any earlier input line is at least
    ``threshold``. Lines are ordered by ``doc_id``, then by position in the document.

    Lines without words are kept, and null text stays null. Rows with the same id and text are not
    deduplicated against each other.
    """
    text = F.col("doc.text")
    kept_numbers = F.coalesce("kept", F.array())
    n_lines = F.coalesce("n_lines", F.size(F.split(text, "\n")))
    deduped_text = F.array_join(_lines_at(text, kept_numbers), "\n")
    output_text = F.when(F.col("n_removed") > 0, deduped_text).otherwise(text)
    return (
        documents.wrap_in_struct(docs, documents.origin_key())
        .join(kept_lines(docs, threshold), "origin", "left")
        .withColumn("n_lines", n_lines)
        .withColumn("n_removed", F.col("n_lines") - F.size(kept_numbers))
        .select(
            F.col("doc").withField("text", output_text).alias("doc"),
            "n_lines",
            "n_removed",
        )
    )


@stores_only_result
def kept_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Find the lines that are not similar to any earlier line.

    Returns ``origin, n_lines, kept``, where ``kept`` holds zero-based line numbers. A document with
    no remaining lines may be omitted.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(documents.origin_key(), documents.text())
    line_join = _LineJoin.of(texts, ratio)
    removed = line_join.by_document(line_join.later_matches()).withColumnRenamed(
        "numbers", "removed"
    )
    kept_numbers = F.array_except("numbers", F.coalesce("removed", F.array())).alias(
        "kept"
    )
    return line_join.sets.join(removed, "base", "left").select(
        "origin", "n_lines", kept_numbers
    )


@dataclass(frozen=True)
class _LineJoin:
    """Set-similarity self-join over the lines of ``texts``.

    A line's id is its line number plus its document's ``base`` offset. Offsets are multiples of
    ``stride`` in corpus order. ``sets`` has one row per document, with its line sketches and the
    ``numbers`` of the lines that are blank or the first occurrence of their token set.
    """

    texts: DataFrame
    ratio: Fraction
    levels: np.ndarray
    stride: int
    shards: int
    sets: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, ratio: Fraction) -> "_LineJoin":
        levels = rarity.word_frequency_levels(texts)

        def sketch_batches(batches):
            for batch in split_text_batches(batches):
                sketch_columns = line_sets.sketch_lines(batch["text"], levels, ratio)
                yield pa.record_batch({"origin": batch["origin"], **sketch_columns})

        schema = f"origin {documents.ORIGIN_TYPE}, {line_sets.LINE_SKETCH_COLUMNS}"
        sketches = materialize_to_storage(texts.mapInArrow(sketch_batches, schema))
        entry_count_expr = F.sum(F.length("tokens")) / line_sets.TOKEN_BYTES
        n_rows, stride, n_entries = sketches.agg(
            F.count("*"), F.max("n_lines"), entry_count_expr
        ).first()
        stride = stride or 1
        doc_offsets = add_row_number(
            sketches.select("origin").distinct(), ["origin"], "base"
        )
        doc_offsets = doc_offsets.withColumn("base", F.col("base") * stride)

        # Lines with identical token sets always match, so only the first one enters the join.
        line_id = F.col("base") + F.col("pos")
        first_occurrences = (
            sketches.join(doc_offsets, "origin")
            .select("base", F.posexplode("digests"))
            .groupBy("col", F.when(F.col("col") == F.lit(bytes(16)), line_id))
            .agg(F.min(line_id).alias("line"))
        )
        deduped_lines = doc_offsets.join(
            _group_lines_by_document(first_occurrences, stride), "base"
        )
        if n_rows > doc_offsets.count():
            sketches = sketches.dropDuplicates(["origin"])
        sets = materialize_to_storage(
            sketches.drop("digests").join(deduped_lines, "origin")
        )
        return cls(
            texts,
            ratio,
            levels,
            stride,
            shard_count(texts, n_entries, ENTRIES_PER_SHARD),
            sets,
        )

    def by_document(self, lines: DataFrame) -> DataFrame:
        """Group ``line`` ids by document, returning ``base, numbers``."""
        return _group_lines_by_document(lines, self.stride)

    def later_matches(self) -> DataFrame:
        """Return every ``line`` in ``sets`` that matches a line with a smaller id.

        One match is enough to remove a line, which avoids enumerating all pairs in a large cluster.
        Long posting lists are split into chunks, and each line is first checked against its top few
        candidates in its own chunk. Unresolved lines are then checked against many candidates in
        every chunk and, if still unresolved, against all candidates.
        """
        is_rare = self.levels < rarity.count_to_level(LIST_PIECE)
        # A token that occurs only once in the corpus cannot produce a candidate pair.
        is_repeated = self.levels > rarity.count_to_level(1)
        common_entries = materialize_to_storage(
            self._parcels(self.sets, ~is_rare, bulk=False)
        )
        hot_tokens = materialize_to_storage(
            common_entries.groupBy("token")
            .agg(F.ceil(F.count("*") / LIST_PIECE).alias("pieces"))
            .filter(F.col("pieces") > 1)
        )
        list_sizes = hot_tokens.withColumn("count", F.col("pieces") * LIST_PIECE)

        def assign_shards(
            entries: DataFrame, is_probe: bool, is_indexed: bool
        ) -> DataFrame:
            n_chunks = F.coalesce("pieces", F.lit(1))
            own_chunk = hash_bucket(F.xxhash64("token", "line"), n_chunks)
            chunk = own_chunk if is_indexed else explode_range(n_chunks)
            shard = (F.col("shard") + F.col("piece")) % self.shards
            return (
                skew_join(
                    entries, hot_tokens, "token", "line", "left", counts=list_sizes
                )
                .withColumns(
                    {
                        "piece": chunk,
                        "probes": F.lit(is_probe),
                        "indexed": F.lit(is_indexed),
                    }
                )
                .withColumn("shard", shard.cast("int"))
            )

        def build_rare_entries(token_mask: np.ndarray, is_probe: bool) -> DataFrame:
            literals = {"pieces": 1, "piece": 0, "probes": is_probe, "indexed": True}
            packed_entries = self._parcels(self.sets, is_rare & token_mask, bulk=True)
            return packed_entries.withColumns(
                {name: F.lit(value) for name, value in literals.items()}
            )

        sharded = assign_shards(common_entries, is_probe=True, is_indexed=True)
        matched, unresolved = self._try(
            build_rare_entries(is_repeated, True).unionByName(sharded), FIRST_TRIALS
        )
        unresolved = unresolved.union(
            sharded.filter(F.col("pieces") > 1).select("line")
        )

        for limit in (SECOND_TRIALS, None):
            pending = materialize_to_storage(
                self.by_document(unresolved.join(matched, "line", "left_anti"))
            )
            if pending.isEmpty():
                break
            pending_sets = self.sets.drop("numbers").join(pending, "base")
            probes = materialize_to_storage(
                self._parcels(pending_sets, is_repeated, bulk=False)
            )
            join_entries = (
                build_rare_entries(rarity.used_counter_mask(probes), False)
                .unionByName(
                    assign_shards(
                        filter_by_keys(common_entries, probes.select("token")),
                        False,
                        True,
                    )
                )
                .unionByName(assign_shards(probes, True, False))
            )
            new_matches, unresolved = self._try(join_entries, limit)
            matched = matched.union(new_matches)
        return matched

    def _parcels(
        self, sets: DataFrame, token_mask: np.ndarray, bulk: bool
    ) -> DataFrame:
        """Build packed index entries for the tokens selected by ``token_mask``.

        ``shard`` is the shard of the posting list's first chunk. Rare tokens are known to have
        short lists, so their entries can be packed together by shard with ``bulk``. Otherwise each
        entry gets its own row, with its ``token`` and ``line``.
        """
        ratio, n_shards = self.ratio, self.shards

        def pack_entries(batches):
            for width, entries in line_sets.build_index_entries(
                batches, ratio, token_mask
            ):
                keys = np.sort(
                    entries["token"] % np.int64(n_shards) << 32
                    | np.arange(len(entries))
                )
                entries = entries.take(keys & 0xFFFFFFFF)
                shard_ids = (keys >> 32).astype(np.int32)
                starts = (
                    ragged.run_starts(shard_ids) if bulk else np.arange(len(shard_ids))
                )
                offsets = np.append(starts, len(shard_ids)) * entries.itemsize
                yield pa.record_batch(
                    {
                        "shard": shard_ids[starts],
                        "token": entries["token"][starts],
                        "line": entries["line"][starts],
                        "width": np.full(len(starts), width),
                        "entries": to_binary(entries.view(np.uint8), offsets),
                    }
                )

        return sets.select("base", "numbers", "sizes", "tokens", "bitmaps").mapInArrow(
            pack_entries, "shard int, token int, line long, width long, entries binary"
        )

    def _try(
        self, packed_entries: DataFrame, limit: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lines with a verified match and the lines that hit the candidate ``limit``."""
        ratio = self.ratio
        pairs = group_by_shard(
            packed_entries.drop("token", "line"), self.shards
        ).applyInArrow(
            lambda shard: line_sets.find_candidate_pairs(shard, ratio, limit),
            "line long, earlier long, place long",
        )
        candidates = materialize_to_storage(
            pairs.groupBy("line", "earlier").agg(
                (F.min("place") == 1).alias("likeliest"),
                (F.max("place") == limit).alias("last"),
            )
        )
        lines = self._texts_of(
            candidates.select(F.explode(F.array("line", "earlier")).alias("line"))
        )
        matched = _verify_candidates(candidates.filter("likeliest"), lines, ratio)
        remaining = materialize_to_storage(
            candidates.filter("NOT likeliest").join(matched, "line", "left_anti")
        )
        return matched.union(
            _verify_candidates(remaining, lines, ratio)
        ), candidates.filter("last").select("line")

    def _texts_of(self, lines: DataFrame) -> DataFrame:
        """Return ``line, text`` for the given line ids by re-reading the documents."""
        lines_by_doc = materialize_to_storage(
            self.by_document(lines).join(self.sets.select("base", "origin"), "base")
        )
        line_texts = _lines_at(F.col("text"), F.col("numbers")).alias("text")
        return materialize_to_storage(
            filter_by_keys(self.texts, lines_by_doc.select("origin"))
            .join(lines_by_doc, "origin")
            .select("base", F.inline(F.arrays_zip("numbers", line_texts)))
            .select(
                (F.col("base") + F.col("numbers")).alias("line"),
                F.col("text").cast("binary"),
            )
            .distinct()
        )


def _group_lines_by_document(lines: DataFrame, stride: int) -> DataFrame:
    line_number = F.col("line") % stride
    line_numbers = F.sort_array(F.collect_set(line_number.cast("int"))).alias("numbers")
    return lines.groupBy((F.col("line") - line_number).alias("base")).agg(line_numbers)


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, ratio: Fraction
) -> DataFrame:
    def verify_batches(batches):
        for batch in batches:
            text_pairs = zip(batch["text"].to_pylist(), batch["other"].to_pylist())
            is_similar = [
                line_sets.are_similar(left, right, ratio) for left, right in text_pairs
            ]
            yield batch.select(["line"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = skew_join(candidates, lines.toDF("earlier", "other"), "earlier", "line")
    pairs = pairs.join(lines, "line").select("line", "text", "other")
    return materialize_to_storage(pairs.mapInArrow(verify_batches, "line long"))


def _lines_at(text: Column, line_numbers: Column) -> Column:
    # The outer lambda binds the split result once; otherwise the text is re-split for every index.
    split_once = F.array(F.split(text, "\n"))
    return F.transform(
        split_once, lambda lines: F.transform(line_numbers, lambda n: lines[n])
    )[0]
