"""End-to-end tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carestrata.cli import available_queries, main
from carestrata.schema import CONTRACTS, FEATURES, RECORDS
from carestrata.sources.tables import table_path

CLIENT_FACTORY_PATH = "tests.stops:connect_by_length"


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main(
        [command, "--warehouse", warehouse.root, *map(str, args)]
    )


def test_pipeline_from_corpus_through_note_files_to_reports(
    run, warehouse, data_dir, tmp_path
):
    file_args = ("--note-files", tmp_path / "files")
    client_args = (
        "--client",
        CLIENT_FACTORY_PATH,
        "--calls-per-wave",
        20,
        "--method",
        "trial",
    )
    assert (
        run(
            "land", "--corpus", f"{data_dir}/sf0.001/note_corpus.parquet", "--limit", 30
        )
        == 0
    )
    assert run("export-notes", tmp_path / "files") == 0
    assert run("catalog", *file_args, "--dry-run") == 0 and not warehouse.has(
        RECORDS.name
    )
    assert run("nightly", *file_args, *client_args) == 0
    assert (
        run("segment", "--reports", tmp_path, "-k", 2, "--run-time", "2024-06-01T09:05")
        == 0
    )
    assert run("validate") == 0

    assert warehouse.read(RECORDS.name).count() == 30
    assert warehouse.read(FEATURES.name).first().extraction_method == "trial"
    assert (tmp_path / "processed_analytics/2024-06-01/090500/cluster_sizes").is_dir()
    statement = "SELECT DISTINCT data_quality_score AS label FROM health_data WHERE annotation_status > ''"
    assert run("sql", statement, "--output", tmp_path / "out") == 0
    assert sorted(pq.read_table(tmp_path / "out")["label"].to_pylist()) == [0, 1]


def test_stream_catalog_ingests_only_files_listed_in_inventory(
    spark, run, warehouse, data_dir, tmp_path
):
    corpus_args = ("--corpus", f"{data_dir}/sf0.001/note_corpus.parquet")
    assert run("file-notes", *corpus_args, "--limit", 5, tmp_path / "files") == 0
    (tmp_path / "files/clinical_notes/late_note_20200115.json").write_text("{}")
    stream_args = [
        "--database",
        "filed",
        "stream-catalog",
        "--warehouse",
        warehouse.root,
    ]
    stream_args += ["--note-files", f"{tmp_path}/files"]
    assert (
        main([*stream_args, "--inventory"]) == 0
        and spark.table("filed.health_data").count() == 5
    )
    assert run("take-inventory", tmp_path / "files") == 0
    assert (
        main([*stream_args, "--inventory"]) == 0
        and spark.table("filed.health_data").count() == 6
    )


def test_init_from_export_and_repair_invalid_rows(run, warehouse, awkward_dir, capsys):
    assert run("init", "--from-export", awkward_dir) == 0
    assert run("validate") == 1
    count_before = warehouse.read(FEATURES.name).count()
    assert run("remove-orphans") == run("fill-defaults") == 0
    assert warehouse.read(FEATURES.name).count() < count_before
    capsys.readouterr()
    assert run("superseded") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_load_into_empty_warehouse_quarantines_orphans(run, warehouse, awkward_dir):
    assert run("load", CONTRACTS.name, table_path(awkward_dir, CONTRACTS)) == 0
    assert warehouse.read(CONTRACTS.name).isEmpty()


@pytest.mark.parametrize(
    "command, written",
    [
        (
            "extract --recorded {data}/model_replies.parquet --batch-size 5",
            "note_outcomes",
        ),
        ("ask --client {client} --batch-size 5", "model_replies"),
        (
            "drain --recorded {data}/model_replies.parquet --max-calls 1",
            "given_up_notes",
        ),
        ("sync", "archived_features"),
        ("layout --buckets 4", "insured_customer"),
        ("refile", "health_data"),
        (
            "delete policy_contract --where status='CANCELLED' --rows-only",
            "contract_benefit",
        ),
        ("replay", "rejected_replies"),
        ("summarize --incremental", "summary_deltas"),
        ("departments --reports {out}", "department_labels"),
        ("refresh --write-back", "health_data"),
        ("layout", "patient_summary"),
        ("delete group_account --where status='CLOSED'", "group_account"),
        ("stream-catalog --listing {data}/note_objects.parquet", "health_data"),
        (
            "stream-notes --listing {data}/note_objects.parquet --client {client}",
            "health_features",
        ),
        ("stream-summary {data}/health_features.parquet", "summary_deltas"),
        ("stream-replies {data}/model_replies.parquet", "daily_reply_counts"),
    ],
)
def test_each_command_writes_its_target_table(
    run, warehouse, awkward_dir, tmp_path, command, written
):
    run("init", "--from-export", awkward_dir)
    history_before = warehouse.history(written)
    assert (
        run(
            *(
                arg.format(data=awkward_dir, out=tmp_path, client=CLIENT_FACTORY_PATH)
                for arg in command.split()
            )
        )
        == 0
    )
    assert len(warehouse.history(written)) == len(history_before) + 1


def test_uninitialized_warehouse_exits_with_missing_table_error(run):
    with pytest.raises(SystemExit, match="no table health_data"):
        run("summarize")


def test_extract_requires_model_option(run):
    with pytest.raises(SystemExit, match="exactly one of"):
        run("extract")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        available_queries()
    )


def test_query_command_prints_rows(spark, awkward_dir, capsys):
    assert main(["query", "catalog_run_counts", awkward_dir]) == 0
    assert "rejected" in capsys.readouterr().out
