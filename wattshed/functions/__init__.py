"""Column expressions that need no shuffle or Python UDF and ignore the session time zone."""
