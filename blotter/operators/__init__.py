"""Storage-agnostic DataFrame transformations.

Most are lazy. On large inputs, those with a join first run a small job to size each side of it.
"""
