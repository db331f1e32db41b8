"""Diagnostics coverage and utilization of Azure VMs."""
