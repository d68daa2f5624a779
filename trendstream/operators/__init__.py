"""DataFrame operators that preserve parallelism when keys are heavily skewed."""
