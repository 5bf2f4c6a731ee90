"""Compute and query exact token counts for every prefix of a text.

``prefix_table`` tokenizes each text once. It returns a plain binary column that can be persisted
and then queried without a tokenizer. All functions operate row by row and require no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.llm.byte_bpe import ByteBpe, PrefixCounter

_FIT_FIELDS = ["n_tokens", "fit_chars", "fit_tokens"]


def prefix_table(text: Column, tokenizer: ByteBpe) -> Column:
    """Return the token count of every prefix, delta-encoded as one signed byte per code point.

    Each count matches tokenizing that prefix on its own, with no added tokens and each special
    string counted as one token. Null text is treated as empty, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(tokenizer)
        for texts in batches:
            yield pa.array(
                (counter.steps(value.as_py() or "") for value in texts), pa.binary()
            )

    return encode(F.make_valid_utf8(text))


def fit_to_budget(table: Column, budget: int) -> Column:
    """Find the longest prefix with at most ``budget`` tokens.

    Returns a struct of ``n_tokens`` for the full text and ``fit_chars, fit_tokens`` for the prefix.
    A longer prefix can have fewer tokens, so it may extend past the first ``budget`` tokens.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")

    @F.arrow_udf(", ".join(f"{name} long" for name in _FIT_FIELDS))
    def fit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tables in batches:
            results = np.zeros((len(_FIT_FIELDS), len(tables)), np.int64)
            for row, counts in enumerate(map(_decode_prefix_counts, tables)):
                fit_chars = np.flatnonzero(counts <= budget)[-1]
                results[:, row] = counts[-1], fit_chars, counts[fit_chars]
            yield pa.StructArray.from_arrays(list(results), _FIT_FIELDS)

    return fit(table)


def tokens_in_prefix(table: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points.

    If ``n_chars`` is null or exceeds the text length, return the count for the full text.
    """

    @F.arrow_udf("long")
    def look_up(tables: pa.Array, lengths: pa.Array) -> pa.Array:
        pairs = zip(map(_decode_prefix_counts, tables), lengths.to_pylist())
        results = [
            counts[-1 if n is None else min(max(n, 0), len(counts) - 1)]
            for counts, n in pairs
        ]
        return pa.array(results, pa.int64())

    return look_up(table, n_chars)


def token_count(text: Column, tokenizer: ByteBpe) -> Column:
    """Return the token count of the full text, which is cheaper than building a prefix table."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = tokenizer.counter()
        for texts in batches:
            yield pa.array(
                [counter(value.as_py() or "") for value in texts], pa.int64()
            )

    return count(F.make_valid_utf8(text))


def _decode_prefix_counts(table: pa.Scalar) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(b"\0" + (table.as_py() or b""), np.int8), dtype=np.int64
    )
