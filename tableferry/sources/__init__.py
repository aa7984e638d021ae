"""Readers and writers: lake folders, JDBC databases, warehouses and the CSV manifest."""
