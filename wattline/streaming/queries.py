"""Named streaming queries over a folder of stored tables.

Each function streams the folder's message tables through its job until all
available input is processed (``availableNow``), under a fresh folder beneath
the session's ``spark.checkpoint.dir``, and returns the job's stored result as
a DataFrame. Calling the job functions in ``jobs`` directly with a fixed
``StreamRun`` instead resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.points import upsert_points
from ..plans.queries import NORMALIZE_COLUMNS, POINT_COLUMNS, POWER_RECORD_COLUMNS
from ..schemas import ENVELOPE, OUTCOME, POINT, POWER_RECORD, PROTOCOL_LINE
from ..session import run_folder
from ..sources import tables as T
