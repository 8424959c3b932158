"""The rules, as plain ``DataFrame -> DataFrame`` functions that run on
batches and streams alike: alerts, archive reports, country views,
subscribers and lookups, storage counters, keyword tracking and checks."""
