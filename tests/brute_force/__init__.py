"""Reference implementations of every exact query, computed row by row in plain Python without any library code."""
