"""Compute warehouse credit usage: spike detection, daily costs and reports."""
