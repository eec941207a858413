"""Maintain the attribute store from updates that may be out of order or duplicated."""

from functools import partial

from pyspark.sql import DataFrame

from strainlens import schemas
from strainlens.jobs.bookkeeping import open_attribute_store, merge_attribute_updates
from strainlens.operators.catalog import attributes
from strainlens.streaming.base import RunningTotals, StreamJob
from strainlens.workspace import checkpointed, run_concurrently


class AttributeStream(StreamJob):
    """Merges each batch into the ``settings`` and ``activity`` tables. Late updates never overwrite newer ones."""

    schema = schemas.ATTR_UPDATES
    time_column = "updated_at"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["update_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpointed(batch_df)
        run_concurrently(
            self.spark,
            partial(merge_attribute_updates, updates, f"{self.output_folder}/settings"),
            partial(self._activity().add, attributes.activity(updates), batch_id),
        )

    def result(self) -> DataFrame:
        """Return one document per key."""
        settings = open_attribute_store(self.spark, f"{self.output_folder}/settings")
        return attributes.documents(settings.read(), self._activity().read())

    def _activity(self) -> RunningTotals:
        location = f"{self.output_folder}/activity"
        return RunningTotals(
            self.spark,
            location,
            attributes.ACTIVITY_SCHEMA,
            "doc_key",
            attributes.total_activity,
        )
