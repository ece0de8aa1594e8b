"""Structured Streaming: clean and score flight records as the feed delivers them."""

from aeroprism.streaming.ingest import ingested_flights, start_ingest
from aeroprism.streaming.scoring import score_batch, start_scoring_stream

__all__ = ["ingested_flights", "score_batch", "start_ingest", "start_scoring_stream"]
