"""Built-in jobs for the standard datasets described in `modelyard.jobs.datasets`.

Each job takes a session and the data directory, and returns a DataFrame. Jobs that write output also take an
`output_dir`, which defaults to a scratch directory that is removed when the application exits. A job module's companion
`<module>_sql` defines equivalent DuckDB queries where SQL can express them, and the tests compare the results.
"""
