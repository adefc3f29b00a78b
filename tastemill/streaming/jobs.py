"""Start streaming jobs by name with their input tables and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.plans.etl import read_table
from tastemill.settings import Settings
from tastemill.sources.store import TableStore
from tastemill.streaming import cohort, model, monitors, tables
from tastemill.streaming.runner import StreamTarget

STREAM_JOBS = (
    "ratings",
    "latest-entries",
    "cohort",
    "top-items",
    "user-activity",
    "daily-intake",
    "prediction-error",
    "model",
)


def start_job(
    job: str,
    entries: DataFrame,
    target: StreamTarget,
    store: TableStore,
    settings: Settings,
    refit: bool = False,
) -> StreamingQuery:
    """Start one of `STREAM_JOBS`, using a snapshot of the static tables as of startup.

    `refit` makes the model job begin with a full fit.
    """

    def load_table(name: str) -> DataFrame:
        return read_table(store, name, settings.columns)

    table_names = settings.tables
    match job:
        case "ratings":
            return tables.append_ratings(
                entries, load_table(table_names.users), target, settings.columns
            )
        case "latest-entries":
            return tables.track_latest_entries(entries, target)
        case "cohort":
            return cohort.refresh_cohort(
                entries, load_table(table_names.users), target, settings.cohort
            )
        case "top-items":
            return monitors.track_top_items(entries, target)
        case "user-activity":
            return monitors.track_user_activity(entries, target, settings.cohort)
        case "daily-intake":
            return monitors.track_daily_intake(entries, target)
        case "prediction-error":
            return monitors.track_prediction_error(
                entries, load_table(table_names.ratings), target
            )
        case "model":
            users = load_table(table_names.users)
            ratings = load_table(table_names.ratings)
            return model.refresh_model(entries, users, ratings, target, refit=refit)
    raise ValueError(f"job must be one of {STREAM_JOBS}, got {job!r}")
