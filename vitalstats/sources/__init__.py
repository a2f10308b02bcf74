"""Reading and writing tables: parquet inputs, snapshots, CSV dictionaries, workbooks."""

from vitalstats.sources.tables import (REGISTRATION_COLUMNS, read_registrations, read_table)

__all__ = ["REGISTRATION_COLUMNS", "read_registrations", "read_table"]
