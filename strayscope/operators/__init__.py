"""Composable DataFrame transformations.

Operators take feature columns by name and expect finite values; use ``cleaning.filter_finite``
to ensure this. Cluster ids are non-null integers. Operators that label rows preserve all other
input columns.
"""
