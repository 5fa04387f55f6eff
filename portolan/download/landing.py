"""Land API responses as tab-separated trade files, with a log of every call."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.download.audit import LANDED_FILE_NAME_EXPR
from portolan.functions.requests import extract_requested_codes
from portolan.operators.sizing import get_parallelism
from portolan.operators.together import run_concurrently
from portolan.sources.folders import Folder, list_complete_batches, new_batch
from portolan.sources.payloads import parse_payload_records, count_payload_records
from portolan.sources.records import FIELDS, RECORD_SCHEMA
from portolan.sources.stored import read_batches
from portolan.sources.tables import empty_dataframe
from portolan.sources.tsv import tsv_reader, tsv_writer

LOG_SCHEMA = (
    "response_id bigint, file_name string, api_string string, first_code string, "
    "last_code string, time_stamp timestamp_ntz, row_count bigint"
)


@dataclass(frozen=True)
class LandingArea:
    """A folder of landed API responses.

    Each run appends one batch containing both its records and its log rows. A batch is visible only
    once it is complete, so the two stay consistent even if a run is interrupted.
    """

    folder: Folder

    def log(self) -> DataFrame:
        """Read the call log: one row per landed response, including failures."""
        return read_batches(self.folder, "log", LOG_SCHEMA)

    def landing_folders(self) -> list[Folder]:
        """List each batch's trade file folder, oldest first, as the text file loader expects."""
        return [batch / "files" for batch in list_complete_batches(self.folder)]

    def records(self) -> DataFrame:
        """Read all landed records: the 35 fields and the source ``file_name``."""
        spark = self.folder.spark
        source_schema = ", ".join(
            f"{field.source_name} {field.data_type}" for field in FIELDS
        )
        reader = tsv_reader(spark, f"{source_schema}, file_name string")
        batches = (reader.load(folder.path) for folder in self.landing_folders())
        empty_df = empty_dataframe(spark, f"{RECORD_SCHEMA}, file_name string")
        return reduce(DataFrame.union, batches, empty_df)

    def land(self, responses: DataFrame) -> None:
        """Append the records and a log row for every response that is not yet in the log."""
        new_responses = responses.join(self.log(), "response_id", "left_anti")
        # Range partitioning keeps each file in arrival order but splits skewed files across tasks.
        sort_cols = ["file_name", "response_id"]
        records = (
            new_responses.selectExpr(LANDED_FILE_NAME_EXPR, "response_id", "payload")
            .repartitionByRange(get_parallelism(new_responses), *sort_cols)
            .sortWithinPartitions(sort_cols)
            .select("file_name", F.inline(parse_payload_records("payload")))
            .toDF("file_name", *(field.source_name for field in FIELDS))
        )
        log = new_responses.withColumn(
            "codes", extract_requested_codes("api_string")
        ).select(
            "response_id",
            "file_name",
            "api_string",
            F.expr("element_at(codes, 1) AS first_code"),
            F.expr("element_at(codes, -1) AS last_code"),
            F.expr("fetched_at AS time_stamp"),
            count_payload_records("payload").alias("row_count"),
        )
        with new_batch(self.folder) as batch:
            run_concurrently(
                self.folder.spark,
                lambda: tsv_writer(records)
                .partitionBy("file_name")
                .save(f"{batch.path}/files"),
                lambda: log.write.parquet(f"{batch.path}/log"),
            )
