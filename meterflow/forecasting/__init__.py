"""Load forecasting: per-series linear models, pooled kernel and tree models, stacking and blending."""
