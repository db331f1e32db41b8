"""Utilization of EC2 instances and WorkSpaces virtual desktops."""
