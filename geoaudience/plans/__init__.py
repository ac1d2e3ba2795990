"""The jobs: each takes DataFrames and returns a DataFrame; run_* functions bind tables in a folder."""
