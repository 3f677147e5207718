"""Question-level plans over the stored fact and its companions."""
