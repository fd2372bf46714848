"""The high-value classifier: features, distributed training, scoring and the model store."""
