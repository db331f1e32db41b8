"""Time series statistics that apply to any metric."""
