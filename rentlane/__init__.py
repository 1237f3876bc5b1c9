"""rentlane: car-rental fleet, booking and loyalty analytics as Spark jobs.

Every operator is a function from DataFrames to DataFrames. Jobs in
``rentlane.plans`` read the stored tables from a root folder, run the
operators and, where a job changes tables, write the new tables to a fresh
root and return the per-request outcomes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
