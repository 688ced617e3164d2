"""txnlens: Spark-native processing for bank card and account transactions.

The package turns a stream of JSON transaction events and batch extracts into
clean, classified, masked and quality-gated tables, per-merchant fraud rates,
rolling per-account volume and a fraud classifier. Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` builder, so they compose
with ``DataFrame.transform`` and run the same on batch and streaming input.

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
