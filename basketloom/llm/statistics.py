"""Text statistics, and transforms that make them approximately normally distributed for prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.llm import hashing
from basketloom.llm.words import Lines, Words, flatten_bytes, split_text_batches

# Character classes to count (ASCII only).
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)
REPEAT_WINDOW = 3


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with exact ``COUNTS`` columns, all 0 for empty text.

    * ``word_chars``: code points in words.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``n_doubled_words``: words equal to the previous word.
    """

    def append_counts(batches):
        for batch in split_text_batches(batches):
            counts, passthrough = _compute_counts(batch["text"]), batch.drop_columns(
                "text"
            )
            columns = [*passthrough.columns, *(counts[name] for name in COUNTS)]
            yield pa.record_batch(columns, [*passthrough.schema.names, *COUNTS])

    schema = texts.drop("text").schema.toNullable()
    for name in COUNTS:
        schema.add(name, "long")
    return texts.mapInArrow(append_counts, schema)


def share(numerator_col: str, denominator_col: str, padding: int = 1) -> Column:
    """Apply the variance-stabilizing arcsine square root transform to a proportion.

    ``padding`` is added to the denominator so that one character cannot dominate a very short text.
    """
    return F.asin(F.sqrt(F.col(numerator_col) / (F.col(denominator_col) + padding)))


def log_word_length(padding: int = 1) -> Column:
    """Return the log of the mean word length, smoothed with ``padding`` five-character words."""
    return F.log((F.col("word_chars") + 5 * padding) / (F.col("n_words") + padding))


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    lines, (word_ids, vocabulary) = Lines(words), words.named()

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    vocab_bytes, offsets = flatten_bytes(vocabulary)
    masks = {
        name: np.isin(vocab_bytes, list(chars))
        for name, chars in CHARACTER_CLASSES.items()
    }
    masks["word_chars"] = vocab_bytes & 0xC0 != 0x80
    counts = {
        name: ragged.segment_sums(
            ragged.segment_sums(mask, offsets)[word_ids], words.bounds
        )
        for name, mask in masks.items()
    }

    line_codes = pc.split_pattern(texts, "\n").flatten().dictionary_encode().indices
    nonblank_keys = (lines.owners << 32 | np.asarray(line_codes))[lines.word_counts > 0]
    n_lines = count_per_text(nonblank_keys >> 32)

    starts, text_ids = words.window_starts(REPEAT_WINDOW)
    window_keys = (
        text_ids << 32 | hashing.exact_window_ids(word_ids, REPEAT_WINDOW)[starts]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[ragged.duplicate_mask(window_keys), None] + np.arange(REPEAT_WINDOW)
    ] = True

    starts, text_ids = words.window_starts(2)
    return counts | {
        "n_words": words.counts,
        "n_lines": n_lines,
        "n_dup_lines": n_lines - count_per_text(np.unique(nonblank_keys) >> 32),
        "n_repeat_words": ragged.segment_sums(is_repeated, words.bounds),
        "n_doubled_words": count_per_text(
            text_ids[word_ids[starts] == word_ids[starts + 1]]
        ),
    }
