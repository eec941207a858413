"""DataFrame-to-DataFrame transformations.

The top-level modules are general-purpose operators that are robust to key skew.
The subpackages apply them to specific laboratory domains.
"""
