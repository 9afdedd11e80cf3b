"""Readers for the shop's Parquet tables and CSV folders."""
