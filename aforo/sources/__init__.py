"""Reading and writing the dataset's tables."""

from aforo.sources.tables import Dataset, load_dataset, load_tables, load_typed_shows, read_table

__all__ = ["Dataset", "load_dataset", "load_tables", "load_typed_shows", "read_table"]
