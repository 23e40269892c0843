"""Disaggregation of whole-building load into appliance power: input signals, models and evaluation."""
