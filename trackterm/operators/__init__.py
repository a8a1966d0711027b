"""DataFrame transformations.

The modules at this level are building blocks that are robust to key skew.
``vessels`` and ``corpus`` contain the analyses built from them.
"""
