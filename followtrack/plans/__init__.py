"""Jobs: each function takes a session and a data root, reads the stored tables, runs the
operators, writes what the job owns to a fresh folder under ``spark.checkpoint.dir`` and
returns its result as a DataFrame."""
