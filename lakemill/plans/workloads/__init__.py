"""Benchmark workloads for cluster sizing: data generation, scans and a global sort."""
