"""DataFrame -> DataFrame building blocks: keyed joins, upserts, diffs, dedup and reshaping."""
