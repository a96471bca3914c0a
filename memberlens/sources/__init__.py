"""Readers and writers: source tables, warehouse copies, documents, logs and exports."""
