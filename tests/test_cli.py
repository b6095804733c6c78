import json
import re
from pathlib import Path

import pytest

from larder import cli
from larder.queries import all_queries
from larder.sources.tables import table_path

DUMP_TSV = """\
code\tproduct name\tcategories\tbrands\tsodium_100g\tsugars_100g\tfat.100g\tproteins_100g
1\tJam\tSpreads\tAcme\t0\t50\t0\t0
2\tJam\tSpreads\tLate copy\t0\t99\t0\t0
3\tNut butter\tSpreads\tAcme\t0\t5\t50\t20
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_clean_store_then_analyse(run, tmp_path):
    (tmp_path / "dump.tsv").write_text(DUMP_TSV)
    head_stdout = run(
        "clean-store",
        tmp_path / "dump.tsv",
        tmp_path / "store",
        "--head",
        2,
        "--show",
        0,
    )
    assert json.loads(head_stdout)["n_cleaned"] == 1
    run("clean-store", tmp_path / "dump.tsv", tmp_path / "store", "--quoting", "none")
    stdout = run("analyse", tmp_path / "store", tmp_path / "reports")
    assert (
        "550.0" in stdout and "Late copy" not in stdout and "avg_sodium|" not in stdout
    )
    stdout = run(
        "analyse", tmp_path / "store", tmp_path / "reports", "--min-products", 2
    )
    assert "avg_sodium|" in stdout


def test_ragged_records_are_counted_and_saved(spark, run, tmp_path):
    source = tmp_path / "dump.tsv"
    ragged_dir = tmp_path / "ragged"
    source.write_text(DUMP_TSV + "4\tCut short\n")
    options = ["--ragged", ragged_dir, "--single-file", "--show", 0]
    report = json.loads(run("clean-store", source, tmp_path / "store", *options))
    assert (report["n_input"], report["n_ragged_records"]) == (4, 1)
    assert spark.read.parquet(str(ragged_dir)).first().ragged_record == "4\tCut short"


def test_import_dump_then_query(run, tmp_path):
    (tmp_path / "dump.tsv").write_text(DUMP_TSV)
    report = run("import-dump", tmp_path / "dump.tsv", tmp_path / "tables", "--show", 0)
    assert "states" in json.loads(report)["absent_columns"]
    assert "550.0" in run("query", "calorie_ranking", tmp_path / "tables")


def test_query_writes_all_rows_regardless_of_show_limit(
    spark, run, awkward_dir, tmp_path
):
    run("query", "column_profile", awkward_dir, "--output", tmp_path, "--show", 1)
    assert spark.read.parquet(str(tmp_path)).count() == 16


@pytest.mark.parametrize(
    "command, inputs, column",
    [
        ("clean-and-analyse", ["product_dump"], "subject"),
        ("write-history", ["product_dump", "product_edits"], "version_no"),
        ("quarantine-ragged", ["dump_files", "dump_lines"], "reason"),
        (
            "consolidate",
            ["product_dump", "dump_files", "dump_lines", "product_edits"],
            "origin",
        ),
        ("stream-top-calories", ["product_edits"], "calories"),
        ("stream-suspect-edits", ["product_dump", "product_edits"], "nutrient"),
        ("stream-lines", ["dump_files", "dump_lines"], "n_loaded"),
    ],
)
def test_command_prints_expected_column(
    run, awkward_dir, tmp_path, command, inputs, column
):
    assert column in run(
        command, *(table_path(awkward_dir, name) for name in inputs), tmp_path
    )


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("clean-export", tmp_path / "absent.tsv", tmp_path / "output")
    assert exc_info.value.code == 1 and "absent.tsv" in capsys.readouterr().err


def test_docs_list_every_query_with_its_module():
    docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| `(\w+)` \|", docs, re.MULTILINE))
    modules = {
        name: query.__module__.rpartition(".")[2]
        for name, query in all_queries().items()
    }
    assert documented == modules
