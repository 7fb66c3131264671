"""Readers for input tables and writers for exports, output tables and reports."""
