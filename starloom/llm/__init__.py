"""Text preparation for language model training: filter, deduplicate, scrub, mix, pack and shard."""
