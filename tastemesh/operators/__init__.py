"""DataFrame transformations.

Most accept ``by``, the grouping columns that identify independent datasets such as cohorts or
clusters. All datasets are processed in a single plan, and the output retains the ``by`` columns.

Operators that choose a plan based on input size or skew eagerly checkpoint and measure their
input. The final stage of the result is still evaluated lazily.
"""
