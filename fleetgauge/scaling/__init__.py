"""Utilities that keep jobs balanced under data skew. Nothing here is specific to SNMP."""
