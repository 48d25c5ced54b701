"""Machine learning on the warehouse: forecasting, clustering, scoring and recommendations."""
