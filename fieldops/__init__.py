"""Field-operations reporting on Spark.

Turns the tables of a paving contractor's field operations (jobs, work orders,
tasks, time punches, material rows, location rows, subcontractor rows and JSON
work specifications) into per-work-order measures, per-job roll-ups and the
one-line reports the office prints.  Every function takes and returns Spark
DataFrames; no rows are collected to the driver.
"""

from fieldops.config import ReportConfig
from fieldops.sources.tables import Tables, load_tables

__all__ = ["ReportConfig", "Tables", "load_tables"]
