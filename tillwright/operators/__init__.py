"""E-commerce data products implemented as composable DataFrame transformations.

Most take ``star``, a mapping of star schema table names to DataFrames. It can be loaded from the
warehouse, built directly from raw tables, or passed as a plain dict. Monetary values remain exact
decimals.
"""
