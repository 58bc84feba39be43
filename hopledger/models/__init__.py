"""Statistical and ML models: price response, anomaly detection, survival analysis, prediction and segmentation."""
