"""Run submitted SQL statements, scripts and programs, and persist their results."""
