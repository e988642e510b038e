"""tablesync: keep a keyed analytical table in step with its source, on Spark.

The package copies tables in batch, applies streams of inserts, updates and
deletes by key, conforms rows to a target's declared types, writes to JDBC
databases through a stage-and-merge path, and reports where a source and its
target differ.  Everything is expressed with DataFrames and built-in column
expressions so that Catalyst plans each job and the work scales with the data.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
