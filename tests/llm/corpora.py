"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from basketloom.scratch import create_local_dataframe

SYLLABLES = "ka lo mi ne su ta ri po é ßu da ve 語 zo an er".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_words(rng, 1)[0]
    return words


def wrap_lines(words: list[str], width: int = 12) -> str:
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def make_edge_case_corpus(seed: int = 0) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with random IDs.

    Covers duplicates, shared passages, periodic text and other edge cases.
    """
    rng = random.Random(seed)
    passage = random_words(rng, 60)
    base_words = random_words(rng, 120)
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "ONE", "one two", "a\x00b  c d 😀"]
    texts += [
        "x" * 400,
        "ab " * 150,
        "ab " * 90 + "ba",
        "w" * 300 + " " + " ".join(passage),
    ]
    texts += [" ".join(["w" * 300, *passage[:40]]), "\n\nline\n\nline\n"]
    texts += [wrap_lines(random_words(rng, rng.randint(3, 150))) for _ in range(25)]
    texts += [wrap_lines(base_words)] * 4 + [
        "\t\r\n ".join(base_words),
        wrap_lines(base_words).upper(),
    ]
    texts += [
        wrap_lines(apply_random_edits(rng, base_words, rng.randint(1, 5)))
        for _ in range(30)
    ]
    for _ in range(15):
        excerpt = passage[rng.randint(0, 15) : rng.randint(40, 60)]
        prefix = random_words(rng, rng.randint(0, 30))
        suffix = random_words(rng, rng.randint(0, 9))
        texts.append(" ".join(prefix + excerpt + suffix))
    repeated_words = random_words(rng, 45)
    texts.append(" ".join(repeated_words + random_words(rng, 10) + repeated_words))
    ids = rng.sample(range(-50, 10**12), len(texts))
    return list(zip(ids, texts))


def read_sample_corpus(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def make_documents_df(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    names = "origin doc start end spans kept line node count n_words digest shard salt".split()
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in [*names, "a.b"]))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def query_multiset(data_dir: str, query: str) -> Counter:
    """Run a DuckDB query on the text tables in ``data_dir`` and return a multiset of rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "conversations"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return Counter(conn.sql(query).fetchall())
