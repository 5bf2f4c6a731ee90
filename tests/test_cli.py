import re
from pathlib import Path

import pytest

from basketloom import cli
from basketloom.jobs import JOBS
from basketloom.sources.store import open_store
from tests.support import collect_ranked_lists


def parse(job, *options, source="in", target="out"):
    return cli.parse_arguments([job, "--source", source, "--target", target, *options])


def test_report_is_written_to_result_table(spark, odd_shop, target):
    cli.run(
        spark,
        parse("group_top_products", "--set", "n=2", source=odd_shop, target=target),
    )
    ranked_lists = collect_ranked_lists(
        open_store(spark, target, "group_top_products").read("result")
    )
    assert {len(entries) for entries in ranked_lists.values()} == {2}


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)
