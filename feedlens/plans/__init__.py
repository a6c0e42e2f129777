"""Jobs and reports, grouped by subject.

Each module contains functions on DataFrames and tables, and the *queries* that apply them to a
directory of stored tables. A query takes a session and that directory, and returns a DataFrame.
Queries that write also take a `work_dir` for their tables and checkpoints, from which the next run
resumes.
"""
