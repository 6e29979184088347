"""DuckDB SQL for brute-force nearest neighbour search. Only practical for small tables."""

from wearline.queries.common_sql import SPLIT_HISTORY, nan_to_null, filter_under_load
from wearline.schema import RIG_SENSORS

_SQUARED_DISTANCE = " + ".join(
    f"(asked.{name} - known.{name}) * (asked.{name} - known.{name})"
    for name in RIG_SENSORS
    if name != "flow"
)
_NEAREST_NEIGHBOURS = f"min({{'distance': {_SQUARED_DISTANCE}, 'id': known.reading_id, 'flow': known.flow}}, 5)"

FIT_KNN = f"""
    SELECT reading_id, equipment_id, actual, list_avg([found.flow FOR found IN nearest]) AS predicted,
           sqrt(nearest[-1].distance) AS radius
    FROM (SELECT asked.reading_id, asked.equipment_id, asked.flow AS actual, {_NEAREST_NEIGHBOURS} AS nearest
          FROM (FROM {SPLIT_HISTORY} WHERE is_test) AS asked
          LEFT JOIN (FROM {SPLIT_HISTORY} WHERE NOT is_test) AS known ON true
          GROUP BY ALL)
"""

SCORE_WITH_KNN = f"""
    SELECT reading_id, equipment_id, actual, predicted, {nan_to_null("((actual - predicted) / width) ** 2")} AS deviation
    FROM (SELECT *, list_avg([found.flow FOR found IN nearest]) AS predicted
          FROM (SELECT asked.reading_id, equipment_id, asked.flow AS actual, {_NEAREST_NEIGHBOURS} AS nearest,
                       max(known.flow) - min(known.flow) AS width
                FROM {filter_under_load("rig_readings")} AS asked
                JOIN {filter_under_load("rig_history")} AS known USING (equipment_id)
                GROUP BY ALL))
"""
