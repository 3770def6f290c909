"""Sensor messages: metrics, threshold alerts and audited runs."""
