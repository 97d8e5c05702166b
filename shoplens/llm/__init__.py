"""Operators that clean, match, mix, pack and shard text corpora for language-model training."""
