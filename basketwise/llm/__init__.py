"""Operators that prepare text for training language models.

Unless documented otherwise, each operator returns one row per input row, including duplicates, and preserves all input
columns. Output columns overwrite input columns of the same name, and temporary columns never collide with either.
"""
