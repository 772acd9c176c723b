"""Reading the operational tables and writing reports, lake tables and exports."""

from cohortlens.sources.tables import conform, read_jdbc_tables, read_table, read_tables

__all__ = ["conform", "read_jdbc_tables", "read_table", "read_tables"]
