"""Readers that turn tables, landed pages, JSON files and topic messages into typed rows."""
