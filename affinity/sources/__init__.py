"""Readers for the viewing log and related tables."""
