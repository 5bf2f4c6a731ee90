import json
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.llm import queries
from basketloom.llm.byte_bpe import MAX_NATIVE_SPLIT_LENGTH, ByteBpe, PrefixCounter
from basketloom.llm.token_counts import (
    fit_to_budget,
    prefix_table,
    token_count,
    tokens_in_prefix,
)
from tests.llm.corpora import make_documents_df, collect_multiset, read_sample_corpus

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎\x00'.-=!0123aelrstvAé語😀࢏\U000323b0",
    *(
        "'re",
        "'ll",
        "'ve",
        "'s",
        "  ",
        " the",
        "tion",
        "aaaa",
        "<|endoftext|>",
        "<|endof",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe()


@pytest.fixture(scope="module")
def counters(tokenizer):
    return PrefixCounter(tokenizer), tokenizer.counter()


@pytest.fixture(scope="module")
def encoded_length(tokenizer):
    hf_tokenizer = Tokenizer.from_file(tokenizer.path)
    return lambda text: len(hf_tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=1500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map("".join)
)
def test_prefix_counts_match_encoding_each_prefix(counters, encoded_length, text):
    prefix_counter, count_tokens = counters
    counts = np.cumsum(np.frombuffer(prefix_counter.steps(text), np.int8)).tolist()
    assert counts == [encoded_length(text[:end]) for end in range(1, len(text) + 1)]
    assert count_tokens(text) == encoded_length(text)


def test_counts_match_reference_for_rare_characters_and_long_pretokens(
    counters, encoded_length
):
    prefix_counter, count_tokens = counters
    sampled_chars = [
        chr(cp) for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000
    ]
    for text in (
        "'s".join(sampled_chars),
        "a" * 50_000,
        "-" * 9_999,
        "7" * 5_000,
        "\n" * 5_001 + "x",
    ):
        assert np.frombuffer(
            prefix_counter.steps(text), np.int8
        ).sum() == encoded_length(text)
        assert count_tokens(text) == encoded_length(text)


@pytest.mark.parametrize("length", [MAX_NATIVE_SPLIT_LENGTH, 1_100_000])
@pytest.mark.parametrize("filler", [" ", "\n", "é"])
def test_count_matches_reference_for_long_character_run(
    counters, encoded_length, filler, length
):
    _, count_tokens = counters
    text = filler * (length - 1) + "x"
    assert count_tokens(text) == encoded_length(text)


def test_unreachable_token_is_not_counted(tokenizer, tmp_path):
    config = json.loads(Path(tokenizer.path).read_text("utf-8"))
    # Synthetic merge rules: "h e" always applies first, so "th e" is unreachable.
    config["model"]["merges"] = ["h e", "t h", "th e"]
    (path := tmp_path / "short.json").write_text(json.dumps(config))
    custom_bpe = ByteBpe(str(path))
    assert (
        len(
            Tokenizer.from_file(custom_bpe.path).encode("the", add_special_tokens=False)
        )
        == 2
    )
    assert (
        custom_bpe.counter()("the") == sum(PrefixCounter(custom_bpe).steps("the")) == 2
    )


def test_prefix_table_supports_token_budget_lookups(spark, tokenizer, encoded_length):
    texts = [
        None,
        "",
        "😀",
        "internationalisation  isn't<|endoftext|> cheap",
        "one two",
        "one two",
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    tables = docs.select("text", prefix_table(F.col("text"), tokenizer).alias("table"))
    result = tables.withColumn("fit", fit_to_budget(F.col("table"), 1))

    def expected_row(text: str | None) -> tuple:
        counts = [
            encoded_length((text or "")[:end]) for end in range(len(text or "") + 1)
        ]
        longest = max(end for end, count in enumerate(counts) if count <= 1)
        return text, counts[-1], longest, counts[longest], counts[:12][-1], counts[-1]

    count_columns = tokens_in_prefix(F.col("table"), F.lit(11)), token_count(
        F.col("text"), tokenizer
    )
    assert collect_multiset(result, "text", "fit.*", *count_columns) == Counter(
        map(expected_row, texts)
    )
    assert (
        make_documents_df(spark, [])
        .select(prefix_table(F.col("text"), tokenizer))
        .isEmpty()
    )


def test_sample_counts_match_reference_tokenizer(spark, small_shop, encoded_length):
    expected = Counter(
        (doc_id, len(text.encode()), encoded_length(text), encoded_length(text) > 1024)
        for doc_id, text in read_sample_corpus(small_shop)
    )
    result = queries.token_budgets(spark, small_shop)
    assert (
        collect_multiset(result, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
