"""Machine learning jobs on postings: classification, regression, forecasting and topic modeling."""
