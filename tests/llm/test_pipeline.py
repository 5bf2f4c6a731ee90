from fractions import Fraction

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketloom.llm import queries
from basketloom.llm.byte_bpe import ByteBpe
from basketloom.llm.decontamination import normalised
from basketloom.scratch import create_local_dataframe, materialize
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, collect_multiset, read_sample_corpus


def test_each_stage_consumes_previous_stage_output(spark, small_shop):
    tables = [queries.read_table(spark, small_shop, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], small_shop)))
    *doc_tables, packed = tables
    assert all(table.dtypes == doc_tables[0].dtypes for table in doc_tables)
    assert doc_tables[-1].filter("n_chars != length(text)").isEmpty()
    raw, filtered, line_deduped, doc_deduped, clean = (
        dict(list(collect_multiset(t, "doc_id", "text"))) for t in doc_tables
    )

    assert 0.7 * len(raw) < len(filtered) and filtered.items() < raw.items()
    lines = brute_force.without_similar_lines(filtered.items(), Fraction(4, 5))
    assert line_deduped == {
        doc_id: text for doc_id, _, _, text in lines if text.strip()
    }
    groups = brute_force.near_duplicate_groups(line_deduped.items(), 5, Fraction(4, 5))
    assert doc_deduped == {
        doc_id: line_deduped[doc_id] for doc_id, _, _, is_first in groups if is_first
    }
    benchmark = queries.read_table(spark, small_shop, "benchmark")
    items = [normalised(row.text) for row in benchmark.collect()]
    contaminated_ids = {
        n
        for n, text in doc_deduped.items()
        if any(item in normalised(text) for item in items)
    }
    assert contaminated_ids and clean == {
        n: text for n, text in doc_deduped.items() if n not in contaminated_ids
    }

    hf_tokenizer = Tokenizer.from_file(ByteBpe().path)
    counts = {
        n: len(hf_tokenizer.encode(text, add_special_tokens=False))
        for n, text in clean.items()
    }
    assert dict(packed.groupBy("doc_id").sum("n_tokens").collect()) == counts
    assert collect_multiset(
        corpus_pipeline.run(spark, small_shop), "*"
    ) == collect_multiset(packed, "*")


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_handle_edge_case_and_empty_input(spark, small_shop, empty):
    text = read_sample_corpus(small_shop)[0][1]
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "a " * 10**5)]
    docs = make_documents_df(spark, [] if empty else rows).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, small_shop))
    assert set(collect_multiset(docs, "doc_id", "copy")) == (
        set() if empty else {(1, 0)}
    )


def test_decontamination_detects_item_partially_removed_by_line_dedup(spark, tmp_path):
    # The question is synthetic.
    item = (
        "A ferry leaves Zorn at noon with nine crates of pears\n"
        "and takes on four more at each of the three locks upstream of the mill.\n"
        "How many arrive?"
    )
    benchmark = create_local_dataframe(spark, [(1, item)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (1, f"Our quiz for this week goes like so: {item} Send us a card."),
        (2, f"Nobody in class could solve that one today. {item} We all gave up."),
        (3, "A ferry leaves Zorn at noon with nobody on board."),
    ]
    deduped_df = materialize(
        corpus_pipeline.line_dedup(spark, make_documents_df(spark, rows), "")
    )
    assert "locks" not in deduped_df.filter("doc_id = 2").first().text
    clean_df = corpus_pipeline.decontamination(spark, deduped_df, str(tmp_path))
    assert list(collect_multiset(clean_df, "doc_id", "text")) == rows[2:]
