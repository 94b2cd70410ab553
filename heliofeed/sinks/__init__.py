"""Writers: keyed raw tables, rebuilt marts and the JSON exports."""

from heliofeed.sinks.tables import KeyedTable, TableStore

__all__ = ["KeyedTable", "TableStore"]
