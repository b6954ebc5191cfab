"""Incremental scoring of pixel files as they arrive.

The tables are finite files, so every job in ``burnscape.plans`` is a
batch job.  Two steps naturally repeat and run as Structured Streaming queries over
folders of Parquet files: taking in the cells of a newly mapped fire (``take_in_cells``)
and scoring its pixels with the fitted risk forest (``score_arriving_pixels``).
"""

from burnscape.streaming.intake import ingest_new_cells, take_in_cells
from burnscape.streaming.scoring import read_scored, score_arriving_pixels

__all__ = ["ingest_new_cells", "read_scored", "score_arriving_pixels", "take_in_cells"]
