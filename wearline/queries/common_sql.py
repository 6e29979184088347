"""SQL fragments shared by the DuckDB queries. DuckDB follows IEEE 754 when dividing doubles."""

from __future__ import annotations

from collections.abc import Iterable

from wearline.schema import RIG_SENSORS


def _is_nan(value: str) -> str:
    """Build a NaN check. Casting to text stops DuckDB from using Parquet column statistics, which exclude NaN."""
    return f"suffix(({value})::varchar, 'nan')"


def nan_to_null(value: str) -> str:
    """Build an expression that replaces NaN in ``value`` with null."""
    return f"if({_is_nan(value)}, NULL, {value})"


def all_finite(values: Iterable[str]) -> str:
    """Build a predicate that is true if all values are finite."""
    return " AND ".join(
        f"(isfinite({value}) AND NOT {_is_nan(value)})" for value in values
    )


def all_present(values: Iterable[str]) -> str:
    """Build a predicate that is true if no value is null or NaN."""
    return " AND ".join(f"NOT {_is_nan(value)}" for value in values)


def column_by_name(name_expr: str, columns: Iterable[str]) -> str:
    """Build a CASE expression that selects the column named by ``name_expr``, or null for an unknown name."""
    return f"CASE {name_expr} {' '.join(f'WHEN {column!r} THEN {column}' for column in columns)} END"


def passes_threshold(value: str, op: str, threshold: str) -> str:
    """Build a predicate that is true if a value passes a threshold rule and false otherwise, never null."""
    value = nan_to_null(value)
    threshold = nan_to_null(threshold)
    return f"""coalesce(CASE {op} WHEN 'Greater than' THEN {value} > {threshold}
                                  WHEN 'Less than' THEN {value} < {threshold}
                                  ELSE {value} = {threshold} END, false)"""


def trailing_window_values(
    value: str,
    size: int,
    lagged: bool = False,
    key: str = "equipment_id",
    order: str = "reading_id",
) -> str:
    """Collect the last ``size`` values of a series into a list; null unless the window is full and all are finite."""
    offset = int(lagged)
    window_spec = f"(PARTITION BY {key} ORDER BY {order} ROWS BETWEEN {size - 1 + offset} PRECEDING AND {offset} PRECEDING)"
    return f"CASE WHEN count_if({all_finite([value])}) OVER {window_spec} = {size} THEN list({value}) OVER {window_spec} END"


def filter_under_load(relation: str) -> str:
    """Select the rig readings where all six sensor values are finite and the motor is running."""
    return f"(SELECT * FROM {relation} WHERE {all_finite(RIG_SENSORS)} AND motor_current > 2)"


_READING_ID_HASH = "((reading_id % 2147483647 * 1103515245 + 42) % 2147483647)"
SPLIT_HISTORY = f"(SELECT *, {_READING_ID_HASH} * {_READING_ID_HASH} % 2147483647 % 5 = 0 AS is_test FROM {filter_under_load('rig_history')})"

SNAPSHOTS = "(SELECT DISTINCT ON (snapshot_id) * FROM rig_snapshots)"
SNAPSHOT_READINGS = f"""(
    SELECT snapshot_id, equipment_id, taken_at, generate_subscripts(readings, 1) AS reading_id,
           unnest(readings, recursive := true)
    FROM {SNAPSHOTS}
)"""
