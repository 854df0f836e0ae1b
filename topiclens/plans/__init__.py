"""Jobs: each takes a SparkSession and the folder holding the input tables
and returns the result DataFrame, writing its side outputs (corpus files,
rejects, snapshots, model bundles) under the session's shared folder."""
