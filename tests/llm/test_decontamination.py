import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from basketloom.llm import decontamination, edit_search
from basketloom.llm.decontamination import contamination_report, drop_contaminated
from basketloom.llm.edit_search import ItemIndex, substring_distance
from basketloom.llm.exact_search import PassageIndex
from basketloom.llm.words import BATCH_BYTES
from basketloom.scratch import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, collect_multiset, random_words

REPORT_COLUMNS = ("doc_id", "contaminated", "n_items", "item_id", "distance")


def add_typos(rng: random.Random, text: str, count: int, alphabet: str) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@settings(max_examples=300)
@given(st.text("abé😀", min_size=1, max_size=90), st.text("abé😀", max_size=120))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert substring_distance(pattern, text) == brute_force.substring_distance(
        pattern, text
    )


def test_search_returns_exactly_the_matches_within_edit_budget(monkeypatch):
    monkeypatch.setattr(edit_search, "HITS_AT_ONCE", 200)
    rng = random.Random(0)
    for _ in range(40):
        alphabet = rng.choice(["ab", "abcd ", "abcdefghij á!"])
        edit_rate = rng.choice([0, 0.02, 0.1, 0.4])
        items = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 140))) for _ in range(3)
        ]
        budgets = [int(edit_rate * len(item)) for item in items]
        texts = [""]
        for item, budget in [*zip(items, budgets)] * 2:
            padding = [
                "".join(rng.choices(alphabet, k=rng.choice([0, 30]))) for _ in range(2)
            ]
            edited_item = add_typos(rng, item, rng.randint(0, 2 * budget + 1), alphabet)
            texts.append(edited_item.join(padding))
        expected = {
            (text_idx, item_idx, distance)
            for text_idx, text in enumerate(texts)
            for item_idx, item in enumerate(items)
            if (distance := brute_force.substring_distance(item, text))
            <= budgets[item_idx]
        }
        assert set(ItemIndex(items, budgets).search(texts)) == expected


def test_reports_and_drops_contaminated_documents_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 60)
    # Both questions are synthetic.
    first = "Which river runs past the old mill in Zorn"
    second = "How many keys has a Vellan organ?"
    items = [
        (2, first),
        (1, first),
        (None, second),
        (3, "mill"),
        (4, None),
        (5, " " * 30),
    ]
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    filler = " ".join(random_words(random.Random(0), 200_000))
    rows = [
        (1, "WHICH  river\nruns past the old mill in zorn?"),
        (2, f"{filler} Which rivr runs past teh old mill in Born {filler}"),
        (None, f"{second} {first[1:]}"),
        (None, f"{second} {first[1:]}"),
        (3, "Which rivr runs past teh odd mill in Born"),
        (3, None),
        (4, ""),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_multiset(
        contamination_report(docs, benchmark), *REPORT_COLUMNS
    ) == Counter(
        [(1, True, 1, 1, 0), (2, True, 1, 1, 4), *[(None, True, 2, None, 0)] * 2]
        + [(doc_id, False, 0, None, None) for doc_id in (3, 3, 4)]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes and collect_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(rows[4:])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert contamination_report(make_documents_df(spark, []), benchmark).isEmpty()


@given(
    *[st.lists(st.lists(st.sampled_from(["a", "é", "ab"]), max_size=9), max_size=4)] * 2
)
def test_ngram_overlap_matches_brute_force(items, texts):
    def trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    matches = PassageIndex(list(map(" ".join, items)), 3).search(
        list(map(" ".join, texts))
    )
    assert matches == {
        (text_idx, item_idx)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if trigrams(text) & trigrams(item)
    }


def test_drops_documents_with_cross_line_ngram_or_fuzzy_line_match(spark):
    # The question is synthetic.
    item = "Ann has two hens.\nBo has five.\nHow many eggs do they gather together in one week?"
    benchmark = create_local_dataframe(spark, [(1, item)], "item_id long, text string")
    rows = [
        (1, "Cy HAS two hens. Bo has five.\nHow many more is that?"),
        (2, "So how many egs do they gather togther in one week? Guess."),
        (3, "Cy has two hens. Bo has five. How odd."),
    ]
    clean_df = drop_contaminated(make_documents_df(spark, rows), benchmark)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(rows[2:])


def test_short_items_require_exact_match_on_word_boundaries(spark, tmp_path):
    # The benchmark items are synthetic.
    items = [(1, "Who built Zorn?"), (2, "mill"), (3, " "), (4, None)]
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    rows = [
        (1, "WHO  built\nzorn? The mill, the mill."),
        (2, "mill"),
        (3, "sawmill miller"),
    ]
    rows += [(4, "Who built Born?"), (5, None)]
    docs = make_documents_df(spark, rows)
    report = collect_multiset(
        contamination_report(docs, benchmark), "doc_id", "n_items", "n_short_items"
    )
    assert report == Counter([(1, 0, 2), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 0, 0)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean_df = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(rows[2:])


def test_executors_load_all_shards_and_scan_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 100)
    monkeypatch.setattr(decontamination, "HELD_PORTIONS", 2)
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, " ".join(random_words(rng, 15))) for item_id in range(5)]
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    docs = make_documents_df(
        spark, [(n, text + " " * BATCH_BYTES) for n, text in items]
    )
    docs = docs.select("doc_id", "text").coalesce(1)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(type(docs), "toLocalIterator", None)
    matches = decontamination.benchmark_matches(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    )
    assert collect_multiset(matches, "origin.doc_id", "item_id") == Counter(
        (n, n) for n, _ in items
    )
    assert rows_read.value == len(items)
