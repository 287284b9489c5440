"""End-to-end jobs.  Each ``run_*`` function takes a SparkSession and the
folder holding the input tables and returns the job's result DataFrame;
jobs that write (the store, exports, quarantines) write below a fresh run
folder in the session's shared checkpoint folder."""
