"""End-to-end jobs.  Each job takes ``(spark, data_dir, **options)`` and
returns a DataFrame; jobs with side effects (snapshots, published messages)
write them below the session's shared working folder first."""
