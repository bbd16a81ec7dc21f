"""End-to-end jobs on student data. Each takes DataFrames and writes its results to an output folder."""
