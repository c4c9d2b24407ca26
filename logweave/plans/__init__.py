"""End-to-end jobs.  Each public job is a function of (spark, data_dir) that reads
the named tables of ``data_dir`` and returns its result as a DataFrame; the
DataFrame-level form of each job is exposed beside it for reuse and tests."""
