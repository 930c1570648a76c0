"""Data sources: message topics, table exports, the operational database and a synthetic data generator."""
