from datetime import date

import pytest

from indexwarden import Settings
from indexwarden.actions.deliveries import ActionLineStore
from indexwarden.cli import get_commands, main
from tests.builders import T, action_file, day, collect_sorted_rows
from tests.comparison import assert_matches_reference


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(get_commands()) <= set(help_tokens)


def test_result_option_writes_parquet(spark, awkward_dir, tmp_path):
    main(["attribute_gaps", "--data-dir", awkward_dir, "--result", f"{tmp_path}/gaps"])
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/gaps"), "attribute_gaps", awkward_dir
    )


def test_load_drop_folder_filters_by_file_date(spark, tmp_path):
    for file_row in (
        action_file("feed", day(n), f"I{n};;;;;;20260917;") for n in (0, 1)
    ):
        path = tmp_path / "drop" / file_row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file_row["content"])
    dir_args = ["--drop-dir", f"{tmp_path}/drop", "--out-dir", f"{tmp_path}/out"]
    main(["load_drop_folder", *dir_args, "--file-date", str(T)])
    assert collect_sorted_rows(
        ActionLineStore(spark, f"{tmp_path}/out").loaded.read(), "isin"
    ) == [("I0",)]


def test_toml_overrides_only_specified_settings():
    settings = Settings.from_toml(
        "client_id = 9\n[fixings]\nsince = 2027-01-04\nclient_ids = [1]"
    )
    assert (settings.client_id, settings.fixings.since) == (9, date(2027, 1, 4))
    assert settings.fixings.client_ids == (1,)
    assert settings.fixings.excluded_exchanges == Settings().fixings.excluded_exchanges


@pytest.mark.parametrize("line", ["max_gap = 5", "max_gap_minutes = '5'"])
def test_rejects_setting_with_unknown_key_or_wrong_type(line):
    with pytest.raises(ValueError, match="max_gap"):
        Settings.from_toml(f"[imports]\n{line}")
