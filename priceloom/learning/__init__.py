"""Price model scoring, distributed training and evaluation."""
