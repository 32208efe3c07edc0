"""Readers that turn landed exchange and sheet data into typed tables."""
