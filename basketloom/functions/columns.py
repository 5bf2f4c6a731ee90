"""Column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores and distances to nine decimal places so that summation order cannot break a tie.
TIE_SCALE = 1e9
# A row is limited to 2 GB, and each array element takes tens of bytes.
MAX_ARRAY_LENGTH = 20_000_000


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that compares ``value`` rounded to nine decimal places."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * TIE_SCALE)


def order_by_score_desc(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys: ``score_col`` descending (nine decimals), ``tie_breakers`` ascending."""
    return [rounded_sort_key(score_col).desc(), *(F.col(name) for name in tie_breakers)]


def hash_bucket(key: Column | str, buckets: Column | int) -> Column:
    """Hash ``key`` to a deterministic bucket number from 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def explode_range(count: Column | int) -> Column:
    """Explode each input row into one row per integer from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on ``seed`` and ``keys``.

    Unlike ``rand``, the result is unaffected by row order, partitioning or task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two equal-length array columns in double precision."""
    return F.aggregate(
        F.sequence(F.lit(0), F.array_size(left) - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.col(left)[i].cast("double") * F.col(right)[i],
    )


def expand_runs(runs: Column, field: str) -> Column:
    """Run-length decode ``runs`` by repeating each ``field`` value ``copies`` times.

    The expression raises an error if the result would exceed ``MAX_ARRAY_LENGTH``.
    """
    length = F.aggregate(
        runs["copies"], F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    values = F.transform(
        runs, lambda run: F.array_repeat(run[field], run.copies.cast("int"))
    )
    size_error = F.raise_error(
        f"one user has over {MAX_ARRAY_LENGTH} rows, too many for one array"
    )
    return F.when(length <= MAX_ARRAY_LENGTH, F.flatten(values)).otherwise(size_error)


def utf16_length(text: Column | str) -> Column:
    """Return the string length in UTF-16 code units, as measured by Java databases."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
