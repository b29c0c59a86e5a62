"""Parse sensor log paths of the form `<year-month-day>/<log type>[.<any>].log[.gz]`."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

LOG_FILE = "log_file"

# Parses the `folder` name as a date, with optional zero-padding; null if the date is invalid.
FOLDER_DATE_EXPR = r"""
    CASE WHEN folder RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z'
        THEN try_cast(folder AS DATE) END
"""

_VERDICT_EXPR = f"""
    CASE WHEN folder_date IS NULL THEN 'no_date_folder'
        WHEN path LIKE '%/%/%' THEN 'nested'
        WHEN endswith(path, '.log') OR endswith(path, '.log.gz') THEN '{LOG_FILE}'
        ELSE 'not_a_log' END
"""
_LOG_TYPE_EXPR = f"""
    CASE WHEN verdict = '{LOG_FILE}' THEN translate(
        substring_index(substring_index(path, '/', -1), '.', 1),
        '{ascii_uppercase}-', '{ascii_lowercase}_'
    ) END
"""


def with_path_metadata(files_df: DataFrame) -> DataFrame:
    """Add `folder`, `folder_date`, `verdict` and `log_type`, derived from the relative `path`."""
    return (
        files_df.withColumn(
            "folder", expr("nullif(substring_index(path, '/', 1), path)")
        )
        .withColumn("folder_date", expr(FOLDER_DATE_EXPR))
        .withColumn("verdict", expr(_VERDICT_EXPR))
        .withColumn("log_type", expr(_LOG_TYPE_EXPR))
    )


def filter_log_files(files_df: DataFrame, log_type: str | None = None) -> DataFrame:
    """Return the files eligible for import, with their `folder`, `folder_date` and `log_type`."""
    predicate = (
        col("verdict") == LOG_FILE if log_type is None else col("log_type") == log_type
    )
    return with_path_metadata(files_df).filter(predicate).drop("verdict")
