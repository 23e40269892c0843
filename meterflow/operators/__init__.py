"""DataFrame operators for grouped time series: cleaning, resampling, feature engineering and splitting."""
