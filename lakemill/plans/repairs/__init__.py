"""Car repair count requests and their call lineage."""
