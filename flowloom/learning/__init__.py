"""ML jobs: name classification, clustering, forecasting, link prediction and anomaly detection."""
