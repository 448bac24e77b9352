"""Models built on the features: fraud classification, customer segmentation and anomaly scoring."""
