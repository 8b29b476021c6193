"""Readers for the raw marketplace tables and writers for tables and documents."""
