"""Test data utilities: synthetic feeds, defect injection, sampling and masking."""
