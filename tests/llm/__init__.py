"""Tests of the corpus operators on small rows that they build."""
