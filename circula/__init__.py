"""circula: lending analytics for a library network, written as Spark jobs.

The package reads the seven lending tables (authors, genres, publishers,
books, readers, loans, fines), validates and loads them, derives due dates,
loan statuses and fines, runs the lending reports and dashboard measures,
exports CSV datasets for BI tools and keeps streaming figures current.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole plan stays lazy and Catalyst/AQE choose the physical strategy.
"""

from circula.schema import AS_OF, TABLES
from circula.sources.tables import Lending, read_lending, read_table

__all__ = ["AS_OF", "TABLES", "Lending", "read_lending", "read_table"]
