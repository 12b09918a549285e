"""Dashboards and analyses for patch planning."""
