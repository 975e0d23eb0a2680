"""Readers and writers for CSV deliveries, stored tables and relational databases."""
