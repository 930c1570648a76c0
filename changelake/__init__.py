"""Change data capture (CDC) analytics on Spark: ingest CDC topics into lake tables, then validate and maintain them."""

__version__ = "0.1.0"
