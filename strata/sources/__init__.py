"""Readers: table folders, bulk NDJSON request bodies, index patterns and foreign databases."""
