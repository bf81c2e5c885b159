"""Readers that turn landed raw data (CSV lines, XML, JSON, logs) into typed rows."""
