"""Every job and report, exposed as a function of ``(spark, data_dir)`` over a folder of input tables.

The functions pin the dates that the jobs and plans take as arguments. All writes go to a fresh
scratch warehouse, so they never modify their input, each other's results or production.
"""
