"""Corporate-action files: `actions/FEED/corporateactions-yyyy-MM-dd.csv` in the drop folder."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import parse_date
from indexwarden.operators.frames import with_column_evaluated_once

# CSV fields in file order. All are strings except `effective_date`.
FIELDS = (
    "isin",
    "ric",
    "constituent_name",
    "action_type",
    "action_category",
    "status",
    "effective_date",
    "remark",
)
CONFIRMED = "confirmed"

# Bytes-to-KB conversion factor the desk uses to report file sizes.
KB_PER_BYTE = 0.000977

_PATH_PATTERN = r"\Aactions/([^/]+)/corporateactions-([^/]+)\.csv\z"
_LINES_PER_CHUNK = 4096

# A field may start with a quoted section, where ';' is literal, and ends at the next ';' after it.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf";((?:{_QUOTED_PATTERN})?+[^;]*+)"


def file_name(file_date: date | None = None) -> str:
    """Return the action file name for `file_date`, or a glob for all dates if it is omitted."""
    return f"corporateactions-{file_date or '*'}.csv"


def action_files(drop_files_df: DataFrame, file_date: date | None = None) -> DataFrame:
    """Return action files with their `feed`, `file_date` and size, optionally filtered by date."""
    path = F.col("file_path")
    candidates_df = drop_files_df.where(path.startswith("actions/"))
    if file_date:
        candidates_df = candidates_df.where(path.endswith(f"/{file_name(file_date)}"))
    size_bytes = F.octet_length("content").cast("bigint")
    enriched_df = candidates_df.withColumns(
        {
            "feed": F.regexp_extract(path, _PATH_PATTERN, 1),
            "file_date": parse_date(F.regexp_extract(path, _PATH_PATTERN, 2)),
            "size_bytes": size_bytes,
            "size_kb": size_bytes * KB_PER_BYTE,
        }
    )
    return enriched_df.where(F.col("file_date").isNotNull())


def action_lines(files_df: DataFrame) -> DataFrame:
    """Parse `action_files` into typed rows with `raw_line`, skipping headers and empty lines.

    `problem` is 'field_count' if a line does not have exactly eight fields (all fields are then
    null), 'bad_date' if the effective date is not a valid yyyyMMdd date, and null for a valid line.
    Quotes that do not enclose an entire field are preserved. There is no limit on line length.
    """
    file_columns = ["file_path", "feed", "file_date"]
    raw_lines = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
    lines_df = (
        files_df.select(
            *file_columns, F.posexplode(raw_lines).alias("index", "raw_line")
        ).where((F.col("index") > 0) & (F.col("raw_line") != ""))
        # Repartition to avoid skew from large files; parsing costs more than the shuffle.
        .repartition("file_path", F.floor(F.col("index") / _LINES_PER_CHUNK))
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(";"), "raw_line"), F.lit(_FIELD_PATTERN)
    )
    parsed_df = with_column_evaluated_once(lines_df, "fields", fields)

    record = _parse_record(F.col("fields"))
    has_valid_field_count = F.size("fields") == len(FIELDS)
    values = {name: record[name] for name in FIELDS}
    values["effective_date"] = parse_date(record["effective_date"], separator="")
    problem = F.when(~has_valid_field_count, "field_count").when(
        values["effective_date"].isNull(), "bad_date"
    )
    return parsed_df.select(
        *file_columns,
        (F.col("index") + 1).alias("line_number"),
        "raw_line",
        *[
            F.when(has_valid_field_count, value).alias(name)
            for name, value in values.items()
        ],
        problem.alias("problem"),
    )


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the `action_lines` rows that parsed successfully."""
    return lines_df.where(F.col("effective_date").isNotNull()).select(
        "feed", "file_date", *FIELDS
    )


def filter_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return `action_lines` rows to quarantine, with file, line number, raw text and problem."""
    return lines_df.where(F.col("problem").isNotNull())


def _parse_record(fields: Column) -> Column:
    """Convert a field array to a named struct, unquoting values and mapping empty ones to null.

    Spark's CSV parser is not used because it fails the whole job on a line with too many fields.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z")
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    return F.struct(
        *[parse_field(F.get(fields, i)).alias(name) for i, name in enumerate(FIELDS)]
    )
