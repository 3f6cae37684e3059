"""DataFrame transformations for the marketplace's cleaning rules, derived tables and reports.

Reports take cleaned tables, whether cleaned on the fly or read from the warehouse. Facts are
pre-aggregated to the grain of the join key wherever doing so does not change the result.
"""
