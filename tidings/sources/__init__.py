"""Readers: stored tables (batch or stream), landed ZIP feed files, the
partitioned message log, manifests of expected feed files, and lookups from
files or a database."""
