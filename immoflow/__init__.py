"""immoflow: a Spark-native pipeline for French-language property listings.

Stored results pages and listing cards become staged text rows, staged rows
become a typed clean table (outliers and duplicate links removed), and the clean
table feeds a star schema, a flat feature table, CSV exports, reports and
validation checks. Every step is a DataFrame transformation; only the modules in
``immoflow.sources`` and ``immoflow.plans`` write data.
"""

__version__ = "0.1.0"
