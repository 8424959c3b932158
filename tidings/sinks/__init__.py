"""Writers: snapshots, keyed appends that make reruns add nothing, bucketed
and partitioned tables, and message publishing to folders or Kafka."""
