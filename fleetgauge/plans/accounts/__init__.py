"""Cross-account reports: organizations, shared tenants, owners and total waste."""
