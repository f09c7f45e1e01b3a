"""Status documents from other desks: `status/DESK/yyyy-MM-dd/SUITE.json` in the drop folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import parse_date
from indexwarden.functions.logic import is_distinct_from
from indexwarden.operators.frames import with_column_evaluated_once

# Check values are read as variants, because a string column would also accept numbers and arrays.
DOCUMENT_SCHEMA = (
    "struct<check_name: string, timestamp: string, checks: map<string, variant>>"
)

_PATH_PATTERN = r"\Astatus/([^/]+)/([^/]+)/([^/]+)\.json\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_status_documents(
    drop_files_df: DataFrame, suites: Sequence[str]
) -> DataFrame:
    """Parse the given suites' files into `desk`, `report_day`, `suite`, `timestamp` and `checks`.

    `checks` is an array of (`check_label`, `status`) structs. It is null unless the file contains
    exactly one JSON object whose `checks` field is a non-empty object with only string values.
    """
    path = F.col("file_path")
    status_files_df = drop_files_df.where(path.startswith("status/")).select(
        F.regexp_extract(path, _PATH_PATTERN, 1).alias("desk"),
        parse_date(F.regexp_extract(path, _PATH_PATTERN, 2)).alias("report_day"),
        F.regexp_extract(path, _PATH_PATTERN, 3).alias("suite"),
        "content",
    )
    suite_files_df = status_files_df.where(
        F.col("report_day").isNotNull() & F.col("suite").isin(*suites)
    )
    parsed_df = with_column_evaluated_once(
        suite_files_df, "parsed", _parse_with_sentinel(F.col("content"))
    )

    documents = F.col("parsed.documents")
    is_well_formed = (
        F.col("parsed.malformed").isNull()
        & (F.size(documents) == 2)
        & (F.get(documents, 1)["check_name"] == _sentinel(F.col("content")))
    )
    document = F.when(is_well_formed, F.get(documents, 0))
    entries_df = with_column_evaluated_once(
        parsed_df, "entries", _sorted_entries(document["checks"])
    )
    return entries_df.select(
        "desk",
        "report_day",
        "suite",
        document["timestamp"].alias("timestamp"),
        _valid_checks(F.col("entries")).alias("checks"),
    )


def _parse_with_sentinel(content: Column) -> Column:
    """Parse a document wrapped in a JSON array with a sentinel, to detect trailing content.

    `from_json` ignores anything after the first value. The sentinel is parsed as the second
    element only if the document has no trailing content.
    """
    wrapped_json = F.format_string(
        '{"documents":[%s,{"check_name":"%s"}]}', content, _sentinel(content)
    )
    schema = f"documents array<{DOCUMENT_SCHEMA}>, malformed string"
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _sentinel(content: Column) -> Column:
    return F.xxhash64(content).cast("string")


def _sorted_entries(checks: Column) -> Column:
    """Sort entries by label, then original position; `status` is null for non-string values."""

    def parse_entry(entry: Column, position: Column) -> Column:
        value = entry["value"]
        status = F.when(
            F.schema_of_variant(value) == "STRING", value.try_cast("string")
        )
        return F.struct(
            entry["key"].alias("check_label"),
            position.alias("position"),
            status.alias("status"),
        )

    return F.sort_array(F.transform(F.map_entries(checks), parse_entry))


def _valid_checks(entries: Column) -> Column:
    """Deduplicate sorted entries by label, keeping the last occurrence.

    Return null if there are no entries or any remaining value is not a string.
    """

    def is_last_for_label(entry: Column, index: Column) -> Column:
        return is_distinct_from(
            entry["check_label"], F.get(entries, index + 1)["check_label"]
        )

    checks = F.transform(
        F.filter(entries, is_last_for_label), lambda entry: entry.dropFields("position")
    )
    all_strings = F.forall(checks, lambda check: check["status"].isNotNull())
    return F.when((F.size(entries) > 0) & all_strings, checks)
