"""MLlib model training and inference, on a whole DataFrame or per group."""
