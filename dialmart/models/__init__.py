"""Models trained on the staged records: risk scoring, estimation, segmentation and forecasting."""
