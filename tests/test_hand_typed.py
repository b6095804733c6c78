"""Tests for loading manually entered dumps, using synthetic malformed lines."""

import pytest

from larder.plans.intake.hand_typed import load_hand_typed
from larder.settings import session_settings
from tests.support import collect_sorted_tuples

HEADER = "row_id\t product name \tnote"
CASES = {
    '1\t Jam \t9" \\" pie': ("ok", 1, " Jam ", '9" \\" pie'),
    '2\t"a\tb \\" \\\\ \\n"\t""': ("ok", 2, 'a\tb " \\ \\n', None),
    '3\t"Best jam\tx': ("bad_quote", 3, None, None),
    '4\t"Best" jam\tx': ("bad_quote", 4, None, None),
    '5\tx\t"ends in \\"': ("bad_quote", 5, None, None),
    "6\tPi\tzza\tx": ("ragged", 6, None, None),
    "": ("ragged", None, None, None),
    '7\t\t"' + "long\\\\" * 50_000 + '"': ("ok", 7, None, "long\\" * 50_000),
}


@pytest.mark.parametrize("block_bytes", [50_000, "128m"])
def test_malformed_line_does_not_affect_other_lines(spark, tmp_path, block_bytes):
    source = tmp_path / "dump.tsv"
    output = tmp_path / "output"
    source.write_bytes("\r\n".join(["\ufeff" + HEADER, *CASES]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        result = load_hand_typed(spark, str(source), str(output))
    assert result.rows.columns == ["status", "row_id", "product_name", "note"]
    assert set(collect_sorted_tuples(result.rows)) == set(CASES.values())
    assert result.report == {"n_ok": 3, "n_bad_quote": 3, "n_ragged": 2, "n_header": 1}
    quarantined_df = spark.read.parquet(str(output / "outcome=quarantined"))
    malformed = [
        (line, status) for line, (status, *_) in CASES.items() if status != "ok"
    ]
    assert collect_sorted_tuples(quarantined_df, "line_text", "status") == sorted(
        malformed
    )


def test_missing_input_and_header_mismatch_errors_include_path(spark, tmp_path):
    source = tmp_path / "dumps"
    output = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError, match="dumps"):
        load_hand_typed(spark, str(source), output)
    source.mkdir()
    (source / "1.tsv").write_text("code\tname\n1\tJam\n")
    (source / "2.tsv").write_text("name\tcode\nTea\t2\n")
    with pytest.raises(ValueError, match="header does not conform.*tsv"):
        load_hand_typed(spark, str(source), output)
