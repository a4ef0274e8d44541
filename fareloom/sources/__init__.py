"""Reading input tables and writing output tables."""

from fareloom.sources.formats import CSV, JSON, PARQUET
from fareloom.sources.inputs import Inputs
from fareloom.sources.tables import Dataset, Outputs, Versions

__all__ = ["CSV", "JSON", "PARQUET", "Dataset", "Inputs", "Outputs", "Versions"]
