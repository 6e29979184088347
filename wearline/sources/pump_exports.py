"""Parse raw pump logger exports: semicolon-delimited text whose column order, date format and line endings vary by file.

Spark's CSV reader assumes one header for all files and cannot report which line failed or why, so exports are split
into numbered lines and validated with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from wearline.functions.dates import parse_logger_date
from wearline.operators.series import Series
from wearline.schema import MACHINE, PUMP_SENSORS, READ_AT
from wearline.sources.files import (
    DATE_HEADING,
    FILE_ORDER,
    machine_of_path,
    with_file_order,
)

LINE_COLUMNS = ("file_id", "line_no", MACHINE)
ACCEPTED = "ok"

_EXPECTED_HEADERS = (DATE_HEADING, *PUMP_SENSORS)
# A valid sensor field is empty, a marker for a missing or infinite value, or a decimal number.
_SENSOR_VALUE_PATTERN = r"\A(|NaN|-?inf|[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\z"


def _strip_carriage_return(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _get_header_positions(header: Column) -> Column:
    """Return the index of each expected column in the header, or null unless it has exactly those columns."""
    column_names = split(_strip_carriage_return(header), ";")
    positions = transform(
        lit(list(_EXPECTED_HEADERS)),
        lambda name: (array_position(column_names, name) - 1).cast("int"),
    )
    return when(sort_array(column_names) == lit(sorted(_EXPECTED_HEADERS)), positions)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    trimmed_df = lines.select(
        *LINE_COLUMNS, "layout", _strip_carriage_return("line").alias("line")
    )
    return trimmed_df.filter("line_no > 1 AND line != ''")


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate exports by ``file_id``. Map-side aggregation prevents skew from frequently redelivered files."""
    return files.dropDuplicates(["file_id"])


def explode_csv_lines(files: DataFrame) -> DataFrame:
    """Explode each export's ``csv_text`` into one row per data line."""
    return _filter_data_lines(
        files.withColumn(
            "layout", _get_header_positions(substring_index("csv_text", "\n", 1))
        )
        .select(
            "file_id",
            MACHINE,
            "layout",
            posexplode(split("csv_text", "\n")).alias("index", "line"),
        )
        .withColumn("line_no", col("index") + 1)
    )


def read_export_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read data lines from the exports under ``input_dir``, using each path as ``file_id``. Files may be any size."""
    raw_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    lines = with_file_order(raw_df).withColumnsRenamed(
        {"_file": "file_id", "value": "line"}
    )
    file_series = Series.of(lines, ["file_id"], FILE_ORDER)
    headers = (
        lines.filter("_block = 0")
        .groupBy("file_id")
        .agg(min_by("line", "_place").alias("header"))
    )
    return _filter_data_lines(
        file_series.join(
            file_series.numbered(lines),
            headers.select(
                "file_id", _get_header_positions(col("header")).alias("layout")
            ),
        )
        .withColumn(MACHINE, machine_of_path(col("file_id")))
        .withColumnRenamed("row_no", "line_no")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate each line and set its ``verdict``. Accepted lines get typed values; rejected ones keep ``raw_line``."""
    field_exprs = {
        sensor: f"get(fields, layout[{index}])"
        for index, sensor in enumerate(PUMP_SENSORS, start=1)
    }
    all_numeric = " AND ".join(
        f"{expr} RLIKE r'{_SENSOR_VALUE_PATTERN}'" for expr in field_exprs.values()
    )
    verdict_expr = f"""
        CASE WHEN layout IS NULL THEN 'bad_header'
             WHEN size(fields) != {len(_EXPECTED_HEADERS)} THEN 'bad_width'
             WHEN {all_numeric} THEN '{ACCEPTED}'
             ELSE 'bad_number' END
    """
    cast_exprs = {
        name: f"nanvl(try_cast({expr} AS double), NULL)"
        for name, expr in field_exprs.items()
    }
    is_accepted = f"verdict = '{ACCEPTED}'"
    return (
        lines.selectExpr("*", "split(line, ';') AS fields")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            *LINE_COLUMNS,
            "verdict",
            f"if({is_accepted}, NULL, line) AS raw_line",
            f"if({is_accepted}, nullif(get(fields, layout[0]), ''), NULL) AS date_text",
            *(
                f"if({is_accepted}, {expr}, NULL) AS {name}"
                for name, expr in cast_exprs.items()
            ),
        )
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with dates still as strings."""
    return parsed_df.filter(col("verdict") == ACCEPTED).drop("verdict", "raw_line")


def get_typed_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the output of ``get_accepted_lines`` with the parsed date added as ``read_at``."""
    return get_accepted_lines(parsed_df).withColumn(
        READ_AT, parse_logger_date(col("date_text"))
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter(col("verdict") != ACCEPTED).select(
        *LINE_COLUMNS, "verdict", "raw_line"
    )
