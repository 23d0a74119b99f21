"""End-to-end batch jobs. Each takes its inputs as DataFrames and writes into a workspace."""
