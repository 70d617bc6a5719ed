"""campusflow: Spark-native analytics for a university learning portal.

The library loads and cleans weekly activity logs, answers portal questions,
builds per-(student, course) data marts and upserts them by key, reasons over a
knowledge -> competency -> position requirement graph, and generates seeded
relational data sets. Every job is a function from DataFrames to a DataFrame
built on Spark's own relational operators.
"""

__version__ = "0.1.0"
