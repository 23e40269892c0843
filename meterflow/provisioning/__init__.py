"""Capacity provisioning: offline optima, online policies, cost functions and policy selection."""
