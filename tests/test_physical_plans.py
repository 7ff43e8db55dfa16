"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from zonetally.operators import diagnosis, history, rejects
from zonetally.operators.scan import scan_files
from zonetally.sources import line_tables
from zonetally.sources.snapshot import read_lake


@pytest.fixture(scope="module")
def lake(spark, awkward_dir):
    return read_lake(spark, awkward_dir)


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert inputs
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def test_counting_avoids_text_shuffle_and_pushes_down_zone_filter(lake, explained):
    plan = explained(lake.zones.blocks(lake.copies("CERT")))
    assert not {"line", "buf"} & get_shuffled_columns(plan)
    assert re.search(r"zone_lines.*\nPushedFilters: .*EqualTo\(zone,CERT\)", plan)


def test_files_are_filtered_before_first_aggregate(lake, explained):
    plan_tree = explained(lake.zones.blocks(lake.copies("CERT"))).split("\n\n")[0]
    assert re.search(
        r"HashAggregate.*\n.*Project.*\n.*BroadcastHashJoin LeftSemi", plan_tree
    )


@pytest.mark.parametrize("at_most", [None, 1, line_tables.BROADCAST_BLOCKS + 1])
def test_text_is_filtered_before_shuffle_for_any_block_count(lake, explained, at_most):
    blocks_df = lake.zones.objects.selectExpr("zone", "path", "xxhash64(path) AS block")
    plan_tree = explained(lake.zones.with_text(blocks_df, at_most)).split("\n\n")[0]
    assert re.search(
        r"ObjectHashAggregate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
        plan_tree,
    )


def test_single_file_batch_reads_only_that_file(lake):
    batch_df = lake.zones.lines.select("zone", "path").limit(1).checkpoint()
    assert (
        lake.zones.reading(batch_df).lines.select(batch_df.columns).distinct().collect()
        == batch_df.collect()
    )


def test_routing_requires_no_join_or_shuffle(lake, explained):
    assert not re.search("Join|Exchange", explained(lake.deliveries()))


@pytest.mark.parametrize(
    "operator",
    [
        history.row_history,
        lambda lake: rejects.rank_rejected_vehicles(
            rejects.read_reject_records(lake.rejects)
        ),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(lake, explained, operator):
    assert re.search(r"row_number\(\), \d+, Partial", explained(operator(lake)))


def test_root_cause_analysis_shuffles_hashes_instead_of_rows(lake, explained):
    plan = explained(
        diagnosis._compute_row_evidence(lake, scan_files(lake.zones, lake.copies()))
    )
    assert "row_values" not in get_shuffled_columns(plan)
