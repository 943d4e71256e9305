"""Standalone recipes for the individual steps that build the published tables.

Use them to trace a published metric back step by step, or as short usage examples for the
library's functions, operators and sinks.
"""
