"""Tests for logscope."""
