import pytest

from larder.plans.intake.consolidation import consolidate
from larder.plans.intake.imports import import_files
from larder.plans.intake.lines import (
    clean_files,
    load_files,
    quarantine_ragged,
    read_tab_files,
)
from larder.plans.intake.overlap import compare_with_catalog
from tests.support import (
    make_product_dump,
    edit,
    make_dataframe,
    product,
    collect_sorted_tuples,
)

HEADERS = {1: "categories\t product name \tfat.100g", 2: "a b\ta.b", 3: None}
LINES = [
    (1, "Spreads\tJam\t2"),
    (1, "Spreads\tJam"),
    (1, ""),
    (2, "x\ty"),
    (3, "x"),
    (9, "x"),
]


@pytest.fixture
def raw(spark):
    files = [
        {"file_id": n, "file_name": f"{n}.tsv", "header_line": h}
        for n, h in HEADERS.items()
    ]
    lines = [
        {"line_id": n, "file_id": f, "line_text": text}
        for n, (f, text) in enumerate(LINES)
    ]
    return make_dataframe(spark, "dump_files", files), make_dataframe(
        spark, "dump_lines", lines
    )


def test_skipped_files_are_reported_with_reason(raw, tmp_path):
    result = load_files(*raw, str(tmp_path))
    loaded = collect_sorted_tuples(result.rows, "line_id", "product_name", "fat_100g")
    assert loaded == [(0, "Jam", "2"), (1, "Jam", None)]
    assert [
        (file["file_name"], file["problem"]) for file in result.report["skipped_files"]
    ] == [
        ("2.tsv", "clashing_names"),
        ("3.tsv", "no_header"),
    ]


def test_missing_columns_are_reported_per_file(raw, tmp_path):
    result = clean_files(*raw, str(tmp_path))
    assert collect_sorted_tuples(result.rows, "product_name", "fat_100g", "brands") == [
        ("Jam", 2.0, None)
    ]
    (file,) = result.report["incomplete_files"]
    assert (
        file["lacking"][:2] == ["packaging", "brands"]
        and "fat_100g" not in file["lacking"]
    )


def test_each_line_is_written_to_exactly_one_partition(spark, raw, tmp_path):
    quarantine_ragged(*raw, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "outcome=accepted"))
    quarantined_df = spark.read.parquet(str(tmp_path / "outcome=quarantined"))
    assert collect_sorted_tuples(accepted_df, "line_id") == [(0,), (3,)]
    assert collect_sorted_tuples(quarantined_df, "line_id", "reason") == [
        (1, "too_few"),
        (2, "empty"),
        (4, "no_header"),
        (5, "no_header"),
    ]


def test_each_imported_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "tables")
    input_dir.mkdir()
    (input_dir / "b.tsv").write_bytes(b"product name\tcode\r\nTea\t2\r\n")
    (input_dir / "a.tsv").write_bytes(b'code\tproduct_name\n007\t"Jam\n\n1\n')
    files_df = import_files(spark, str(input_dir), data_dir).rows
    assert collect_sorted_tuples(files_df, "file_id", "header_line") == [
        (1, "code\tproduct_name"),
        (5, "product name\tcode"),
    ]
    loaded = collect_sorted_tuples(
        read_tab_files(spark, data_dir), "line_id", "code", "product_name"
    )
    assert loaded == [(2, "007", '"Jam'), (4, "1", None), (6, "2", "Tea")]


def test_catalog_conflict_requires_values_on_both_sides(spark):
    files_df = make_dataframe(
        spark, "dump_files", [{"file_id": 1, "header_line": "code\tbrands"}]
    )
    texts = ["1\tAcme", "1", "1\tLater", "2\tAcme", "000\tAcme", "\tAcme", ""]
    lines = [
        {"line_id": n, "file_id": 1, "line_text": text} for n, text in enumerate(texts)
    ]
    dump_df = make_product_dump(
        spark, [product(code="1"), product(code="1", brands="Later")]
    )
    overlap_df = compare_with_catalog(
        files_df, make_dataframe(spark, "dump_lines", lines), dump_df
    )
    assert overlap_df.first().asDict() == {
        "file_id": 1,
        "n_lines": 6,
        "n_uncoded": 2,
        "n_new": 1,
        "n_agreeing": 2,
        "n_conflicting": 1,
    }


def test_files_fill_missing_dump_values_and_edits_override_both(spark, tmp_path):
    files_df = make_dataframe(
        spark, "dump_files", [{"file_id": 1, "header_line": "code\tbrands\tstates"}]
    )
    texts = [
        "a\tLate\tnew",
        "a\tLater\t",
        "b\tBolt\t",
        "c\tCut short",
        "000\tNone\t",
        "d\tGone\t",
    ]
    lines = [
        {"line_id": n, "file_id": 1, "line_text": text} for n, text in enumerate(texts)
    ]
    dump_df = make_product_dump(
        spark, [product(code="a", brands=" "), product(code="c"), product()]
    )
    edits = [
        edit(1, "c", 1, brands=None),
        edit(2, "d", 1, is_delete=True),
        edit(3, " ", 1),
    ] * 2
    sources = (
        dump_df,
        files_df,
        make_dataframe(spark, "dump_lines", lines),
        make_dataframe(spark, "product_edits", edits),
    )
    result = consolidate(*sources, str(tmp_path))
    assert collect_sorted_tuples(
        result.rows, "code", "brands", "states", "origin", "n_file_cells"
    ) == [
        ("a", "Late", "ok", "dump", 1),
        ("b", "Bolt", None, "file", 1),
        ("c", None, "ok", "edit", 0),
    ]
    assert result.report.pop("n_uncoded_listings") == 2 and set(
        result.report.values()
    ) == {1}
