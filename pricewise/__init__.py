"""Pricing analytics on Spark: clean retail order lines, enrich them with shopper,
geography and product attributes, and report how demand responds to price.

Subpackages:
    sources    declared input schemas and schema-checked readers
    functions  shared column expressions (price bands, exact measures, claims, parsing)
    operators  DataFrame-to-DataFrame staging steps and reports
    plans      jobs over an input folder, versioned output tables, the full refresh
    streaming  incremental versions of master and reports over a stream of lines
"""

__version__ = "0.1.0"
