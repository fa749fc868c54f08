"""Models trained on the accident data: prediction, effect estimation, clustering and anomaly detection."""
