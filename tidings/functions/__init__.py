"""Column expressions and join helpers shared by the jobs: threshold tests
that push down to Parquet, wire-field typing, and the size-checked
broadcast."""
