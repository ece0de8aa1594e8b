"""Incremental scoring of newly delivered flight records.

The feed lands Parquet files in a folder; a file-source stream picks up new
files, and each micro-batch is cleaned against the dimension tables, given
the saved feature state and scored by the saved classifier. Nothing is
refitted. Scoring is stateless per record, so no watermark is needed even for
records delivered months late. Each micro-batch is written to its own
``batch_id=<n>`` folder with overwrite, so a retried batch replaces its own
output instead of duplicating it, and the checkpoint records which files
were consumed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroprism import schemas
from aeroprism.operators.cleaning import clean_flights
from aeroprism.operators.features import FeatureModel
from aeroprism.operators.training import predict
from aeroprism.session import scratch_path
from aeroprism.sources.tables import RawTables


def score_batch(batch: DataFrame, dims: RawTables, state: FeatureModel,
                model: GBTClassificationModel) -> DataFrame:
    """(record_id, probability, predicted) for one batch of raw flight records."""
    cleaned = clean_flights(batch, dims.carriers, dims.airports, dims.alpha_codes,
                            dims.numeric_codes)
    encoded = state.encode(state.transform(cleaned), label=None)
    return predict(model, encoded, state.feature_columns(), [schemas.ID])


def start_scoring_stream(spark: SparkSession, landing: str, dims: RawTables, state_path: str,
                         model_path: str, output: str, checkpoint: str | None = None,
                         available_now: bool = True, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed
    and stops, otherwise it keeps polling the landing folder."""
    state = FeatureModel.load(spark, state_path)
    model = GBTClassificationModel.load(model_path)
    reader = spark.readStream.schema(schemas.FLIGHT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        scores = score_batch(batch, dims, state, model).withColumn("scored_batch", F.lit(batch_id))
        scores.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint or scratch_path(spark, "scoring_stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
