"""Readers and writers for deliveries, tables, reports and topics."""
