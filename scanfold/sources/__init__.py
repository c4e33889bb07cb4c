"""Readers: landed tables, uploaded report files, and the routing of uploads to adapters."""
