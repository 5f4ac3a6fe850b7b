"""Tests of the quire library."""
