"""The stored capture: deliveries of posts imported into a table by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.posts import project_fields
from feedlens.session import new_work_dir
from feedlens.streaming.capture import CaptureImport


def import_deliveries(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """Import the deliveries in ``landing`` that are new to the table in ``folder`` (by default a
    new one) and return the whole table in flat columns."""
    capture = CaptureImport(spark, folder or new_work_dir(spark, "capture"))
    capture.run(landing)
    return project_fields(capture.read(), _id="_id", day="day", created_at="created_at", lang="lang", text="text",
                          screen_name="user.screen_name", place_name="place.name", original_id="retweeted_status._id")
