"""Operators: functions from Spark DataFrames to Spark DataFrames."""
