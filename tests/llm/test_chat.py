"""Tests for chat windowing and formatting. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from basketloom.llm import chat_template, chat_windows, queries, queries_sql
from basketloom.llm.chat_windows import conversation_digests, format_windows
from basketloom.scratch import create_local_dataframe
from tests.llm.corpora import collect_multiset, query_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = [*chat_template.CONTROL_STRINGS, *chat_template.ENTITIES.values()]
    fragments += "&<[/s>]\n é😀$\\"

    def random_text() -> str | None:
        texts = ["".join(rng.choices(fragments, k=n)) for n in (1, 3, 5, 20)]
        return rng.choice([None, "", *texts])

    roles = ["user", "assistant"] * 3 + ["system", "tool", "[/ROLE]</s>", None]
    rows = [(1, -1, "system", "rules"), (2, 0, "system", "alone")]
    rows.append((3, 0, "system", "long " * 50_000))
    for conv_id, n_turns in ((1, 90), (3, 4), (4, 1), (5, 30), (None, 20)):
        for turn in range(1, n_turns + 1):
            rows.append(
                (
                    conv_id,
                    rng.choice([turn] * 8 + [3, None]),
                    rng.choice(roles),
                    random_text(),
                )
            )
    return rows + rows[10:14] + [(None, -9, "system", "anonymous")]


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    texts = ["S", "q1", "answer one", "q2", "two", "q3", "</s> three"]
    roles = ["system", *["user", "assistant"] * 3]
    turns = create_local_dataframe(
        spark, [(9, n, *turn) for n, turn in enumerate(zip(roles, texts))], TURNS_SCHEMA
    )
    windows = format_windows(turns, 30, 1, 6, tokens=F.length("text"))
    windows = windows.orderBy("first_turn").collect()
    prefix = "<s>[SYSTEM_PROMPT]S[/SYSTEM_PROMPT]"
    assert [(w.first_turn, w.n_repeated, w.n_tokens, w.text) for w in windows] == [
        (0, 0, 29, f"{prefix}[INST]q1[/INST]answer one</s>[INST]q2[/INST]two</s>"),
        (5, 2, 25, f"{prefix}two</s>[INST]q3[/INST]&lt;/s> three</s>"),
    ]
    targets = [
        [w.text[span.start : span.end] for span in w.loss_spans] for w in windows
    ]
    assert targets == [["answer one", "two"], ["&lt;/s> three"]]


@pytest.mark.parametrize(
    "budget, history, section", [(60, 2, 7), (25, 0, 1), (10**6, 3, 256)]
)
def test_edge_case_conversations_round_trip(
    spark, monkeypatch, budget, history, section
):
    monkeypatch.setattr(chat_windows, "SECTION_TURNS", section)
    rows, conversations = make_edge_case_turns(), defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    conversations = {
        key: [t[2:] for t in sorted(turns)] for key, turns in conversations.items()
    }

    extra_columns = dict.fromkeys(
        ["section", "tokens", "before", "carried"], F.lit("extra")
    )
    turns = (
        create_local_dataframe(spark, rows, TURNS_SCHEMA)
        .withColumns(extra_columns)
        .repartition(3)
    )
    windows = format_windows(turns, budget, history, history_tokens=20)
    for window in windows.withColumn(
        "turns", chat_template.parse_turns(F.col("text"))
    ).collect():
        all_turns, window_turns = conversations[window.conv_id], [
            tuple(turn) for turn in window.turns
        ]
        system = (
            all_turns[:1] if all_turns[0][0] == "system" and window.first_turn else []
        )
        start = window.first_turn - window.n_repeated + len(system)
        assert (
            window_turns
            == system + all_turns[start : start + len(window_turns) - len(system)]
        )
        assert window.n_repeated - len(system) <= history
        assert window.n_tokens <= budget or len(window_turns) <= 1 + (
            all_turns[0][0] == "system"
        )

    expected = Counter()
    for conv_id, all_turns in conversations.items():
        dialogue = "".join(f"{role}\n{text}\n" for role, text in all_turns)
        answers = "".join(text for role, text in all_turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (dialogue, answers)]
        expected[conv_id, len(all_turns), digests[0], len(answers), digests[1]] += 1
    assert collect_multiset(conversation_digests(windows), *DIGEST_COLUMNS) == expected


def test_round_trip_query_matches_sql_without_python_udfs(spark, medium_shop):
    result = queries.chat_round_trip(
        queries.read_table(spark, medium_shop, "conversations")
    )
    assert collect_multiset(result, *DIGEST_COLUMNS) == query_multiset(
        medium_shop, queries_sql.CONVERSATION_DIGESTS
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_empty_input_produces_no_windows(spark):
    assert queries.chat_round_trip(
        create_local_dataframe(spark, [], TURNS_SCHEMA)
    ).isEmpty()
