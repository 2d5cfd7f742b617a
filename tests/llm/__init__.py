"""Tests for the corpus operators. All texts and URLs built by these tests are synthetic."""
