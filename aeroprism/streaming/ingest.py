"""A lasting table of cleaned flights that the feed adds to, record by record.

The feed's new files are read as a stream and cleaned against the dimension
tables. A record's first delivery is added and any later one ignored, however late
it comes: the ids seen are kept as state beside the table, in RocksDB, so a run
costs what is new and not what is stored. The stream's progress lies there too.
A run that was stopped goes on where it was, and files that it had not finished
don't count, so nothing is lost or added twice. Read the table with Spark, which
honours the list of finished files in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroprism import schemas
from aeroprism.operators.cleaning import CLEANED_COLUMNS, clean_flights
from aeroprism.session import is_folder, path_exists
from aeroprism.sources.tables import RawTables, read_flight_records

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_ingest(spark: SparkSession, landing: str, dims: RawTables, table: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start adding what lands in ``landing`` (a folder of Parquet files, or one file) to ``table``.

    With ``available_now`` the stream takes in what is there and stops, else it
    goes on polling. Progress is kept in ``<table>-progress``; table and progress
    belong together. A feed without a required column fails. Dimension tables are
    read when the stream starts.
    """
    read_flight_records(spark, landing)  # fails on a missing column
    own = spark.newSession()  # with settings of its own
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = own.readStream.schema(schemas.FLIGHT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_folder(spark, landing):
        landing, _, name = landing.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    # Copies are equal, so it doesn't matter which one stays.
    fresh = reader.parquet(landing).dropDuplicates([schemas.ID])
    cleaned = clean_flights(fresh, dims.carriers, dims.airports, dims.alpha_codes, dims.numeric_codes)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", f"{table.rstrip('/')}-progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def ingested_flights(spark: SparkSession, table: str) -> DataFrame:
    """The table as far as it is finished."""
    if not path_exists(spark, table):
        raise FileNotFoundError(f"{table}: nothing has been taken in yet")
    return spark.read.parquet(table).select(*CLEANED_COLUMNS)
