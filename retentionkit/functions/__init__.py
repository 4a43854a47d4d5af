"""Column-level building blocks: parsers, canonicalisers, bands and statistics.

Every function returns a Spark ``Column`` built from built-in expressions, so cleaning
stays inside whole-stage code generation and Catalyst can prune and push it down.
"""
