from datetime import date
from uuid import uuid4

import pytest

from indexwarden import Tables
from indexwarden.actions.deliveries import ActionLineStore
from indexwarden.sources.action_files import action_files, action_lines, file_name
from indexwarden.sources.database import SETTINGS_PREFIX, Database
from indexwarden.sources.drop_folder import read_drop_folder, restore_drop_folder
from indexwarden.sources.schemas import SCHEMAS
from indexwarden.sources.tables import SchemaError
from tests.builders import (
    T,
    action_file,
    day,
    drop_file,
    collect_sorted_rows,
    make_tables,
)
from tests.comparison import assert_same_rows


def test_sample_tables_match_declared_schemas(spark, sample_dir):
    Tables.from_folder(spark, sample_dir).verify(*SCHEMAS)


def test_verify_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 'x' AS isin, 1L AS econ_num").write.parquet(
        f"{tmp_path}/sector_facts.parquet"
    )
    with pytest.raises(
        SchemaError, match="econ_num is bigint, expected int.*fact_date is missing"
    ):
        Tables.from_folder(spark, str(tmp_path)).verify("sector_facts")


def test_tables_load_from_catalog(spark, awkward_dir):
    listings = Tables.from_folder(spark, awkward_dir).listings
    listings.createOrReplaceGlobalTempView("listings")
    assert (
        Tables.from_catalog(spark, "global_temp").listings.count() == listings.count()
    )


def test_lines_are_parsed_or_flagged_as_malformed(spark):
    # Synthetic lines, most of them intentionally malformed.
    long_remark = "x;" * 30_000
    input_file = action_file(
        "feed",
        T,
        'I1; R ;"A; ""B""";;"";confirmed;20240229;\r',
        "",
        "I2;;;;;;20230229;",
        "I3;;;;;;20240229",
        ";" * 30_000,
        f'I4;;;;;;20240229;"{long_remark}"',
    )
    lines = action_lines(
        action_files(make_tables(spark, drop_files=[input_file]).drop_files)
    )
    columns = [
        "line_number",
        "isin",
        "ric",
        "constituent_name",
        "effective_date",
        "remark",
    ]
    assert collect_sorted_rows(lines, *columns, "problem") == [
        (2, "I1", " R ", 'A; "B"', date(2024, 2, 29), None, None),
        (4, "I2", None, None, None, None, "bad_date"),
        (5, None, None, None, None, None, "field_count"),
        (6, None, None, None, None, None, "field_count"),
        (7, "I4", None, None, date(2024, 2, 29), long_remark, None),
    ]


def test_restore_drop_folder_round_trips_and_prevents_path_traversal(spark, tmp_path):
    contents = {
        "a/plain.csv": "é\r\n",
        "../out.csv": "x",
        "_a/.b/c d+%41*.csv": "y",
        "a/0.csv": "",
    }
    archive = make_tables(
        spark, drop_files=[drop_file(*item) for item in contents.items()]
    )
    folder = tmp_path / "drop folder"
    for _ in range(2):
        restore_drop_folder(archive.drop_files, str(folder))
    assert (
        dict(
            collect_sorted_rows(
                read_drop_folder(spark, str(folder)), "file_path", "content"
            )
        )
        == contents
    )
    assert (folder / "a/plain.csv").read_bytes() == "é\r\n".encode()
    assert list(tmp_path.iterdir()) == [folder]


def test_read_drop_folder_filters_by_file_name(spark, tmp_path):
    for offset in (0, 1):
        (tmp_path / file_name(day(offset))).write_bytes(b"\xff")
    result = read_drop_folder(spark, str(tmp_path), file_name(T))
    assert collect_sorted_rows(result, "file_path", "content") == [(file_name(T), "�")]


def test_read_drop_folder_handles_empty_folder_and_empty_files(spark, tmp_path):
    assert read_drop_folder(spark, str(tmp_path)).isEmpty()
    (tmp_path / "empty.csv").touch()
    result = read_drop_folder(spark, str(tmp_path))
    assert collect_sorted_rows(result, "file_path", "content") == [("empty.csv", "")]


def test_reloading_a_file_replaces_only_its_lines(spark, tmp_path):
    store = ActionLineStore(spark, str(tmp_path))
    initial_files = [
        action_file(feed, T, "old;;;;;;20260917;", "cut;") for feed in ("a", "b", "c")
    ]
    updated_files = [action_file("a", T, "new;;;;;;20260917;"), action_file("c", T)]
    for batch in (initial_files, updated_files):
        store.load(make_tables(spark, drop_files=batch).drop_files)
    assert collect_sorted_rows(store.loaded.read(), "feed", "isin") == [
        ("a", "new"),
        ("b", "old"),
    ]
    assert collect_sorted_rows(
        store.quarantine.read(), "file_path", "raw_line", "problem"
    ) == [(initial_files[1]["file_path"], "cut;", "field_count")]


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def create_table(df, url: str, name: str) -> None:
    df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)


@pytest.mark.parametrize("split_by", ["econ_num", "fact_date"])
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, awkward_dir, database_url, split_by
):
    facts = Tables.from_folder(spark, awkward_dir).sector_facts
    create_table(facts, database_url, "facts")
    database = Database({"url": database_url}, max_connections=2, rows_per_range=10)
    batches = database.read_in_waves(spark, "facts", split_by)
    assert (
        len(batches) > 1 and max(batch.rdd.getNumPartitions() for batch in batches) == 2
    )
    assert_same_rows(
        [row for batch in batches for row in batch.collect()], facts.collect()
    )


def test_credentials_load_from_settings_and_are_hidden_in_repr(spark, configure):
    with pytest.raises(KeyError, match="provider.url"):
        Database.from_settings(spark, "provider")
    # The URL and password are dummy values for this test.
    options = {"url": "jdbc:none", "password": "made-up", "numPartitions": "3"}
    configure(
        {f"{SETTINGS_PREFIX}.provider.{key}": value for key, value in options.items()}
    )
    database = Database.from_settings(spark, "provider")
    assert (database.options["password"], database.max_connections) == ("made-up", 3)
    assert "made-up" not in repr(database)


def test_parsing_is_independent_of_line_length(spark):
    names = {
        '"A;B ""C"" Ltd"': 'A;B "C" Ltd',
        '"A;B" Ltd': '"A;B" Ltd',
        'A "B" Ltd': 'A "B" Ltd',
        '"A Ltd': '"A Ltd',
        '""': None,
    }
    lengths = (10, 2_100, 100_000)
    lines = [
        f"I;R;{name};merger;x;confirmed;20260922;{'r' * n}"
        for name in names
        for n in lengths
    ]
    files = make_tables(
        spark, drop_files=[action_file("feed", T, *lines, ";" * 30_000)]
    ).drop_files
    parsed = action_lines(action_files(files))
    actual = parsed.selectExpr(
        "constituent_name", "length(remark)", "problem"
    ).collect()
    expected_valid = [(name, n, None) for name in names.values() for n in lengths]
    assert_same_rows(actual, [*expected_valid, (None, None, "field_count")])
