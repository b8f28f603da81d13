"""Test exporting results to CSV directories."""

import pytest

from tallyspan.schemas import RESULT
from tallyspan.storage.csv_export import export_results, read_exported
from tests.helpers import AS_OF, SimulatedCrash, ago, make_df, rows, stopping_at


def result(client="acme", as_of=AS_OF, days_back=7, user_id=1, module="m"):
    return (client, as_of, "activities", days_back, None, user_id, module, 1)


def run_export(spark, root, records, as_of=AS_OF):
    results = make_df(spark, records, RESULT)
    export_results(results, str(root), lambda client: as_of)
    return rows(results)


def test_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    modules = [
        None,
        "",
        " ",
        " a ",
        "null",
        '"',
        '""',
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    clients = [
        "",
        "a b",
        "a+b",
        "100%",
        "%2F",
        "a/b",
        "..",
        "_x",
        "[x]*",
        "c:d",
        "x=y",
        "帳票",
    ]
    records = [result(module=name) for name in modules] + [
        result(name) for name in clients
    ]
    expected = run_export(spark, tmp_path / "out", records)
    assert rows(read_exported(spark, str(tmp_path / "out"), AS_OF)) == expected
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_writes_one_file_with_header_per_directory(spark, tmp_path):
    run_export(
        spark, tmp_path, [result("a b", user_id=2), result("a b", user_id=1, module="")]
    )
    (file,) = tmp_path.glob("a b/results/2024-11-05/activities/7/*.csv")
    assert file.read_text() == 'account_id,user_id,module,n\n,1,"",1\n,2,m,1\n'


@pytest.mark.parametrize(("one_file_each", "n_files"), [(True, 1), (False, 4)])
def test_single_file_option_controls_output_file_count(
    spark, tmp_path, one_file_each, n_files
):
    results = make_df(
        spark, [result(user_id=n) for n in range(200)], RESULT
    ).repartition(4)
    export_results(results, str(tmp_path), lambda client: AS_OF, one_file_each)
    assert len(list(tmp_path.glob("acme/**/*.csv"))) == n_files
    assert rows(read_exported(spark, str(tmp_path), AS_OF)) == rows(results)


def test_moves_each_directory_once_before_writing_success_markers(spark, tmp_path):
    records = [result(client, days_back=n) for client in ("a", "b") for n in (1, 7)]
    with pytest.raises(SimulatedCrash), stopping_at(len(records)):
        run_export(spark, tmp_path / "stopped", records)
    with stopping_at(len(records) + 1):
        run_export(spark, tmp_path / "whole", records)
    success_markers = tmp_path.glob(f"*/*/results/{AS_OF}/_SUCCESS")
    assert sorted(path.parts[-5:-3] for path in success_markers) == [
        ("whole", "a"),
        ("whole", "b"),
    ]


@pytest.mark.parametrize("step", [1, 2, 3, 4])
def test_retry_after_crash_overwrites_only_target_run_date(spark, tmp_path, step):
    yesterday_rows = run_export(spark, tmp_path, [result(as_of=ago(1))], ago(1))
    run_export(spark, tmp_path, [result(), result(days_back=1), result("gone")])
    corrected = [result(user_id=2), result(days_back=30)]
    with pytest.raises(SimulatedCrash), stopping_at(step):
        run_export(spark, tmp_path, corrected)
    today_rows = run_export(spark, tmp_path, corrected)
    assert rows(read_exported(spark, str(tmp_path), AS_OF)) == today_rows
    assert rows(read_exported(spark, str(tmp_path), ago(1))) == yesterday_rows
    assert not (tmp_path / "acme/results/2024-11-05/activities/1").exists()
